"""Registry of all queries in the library, indexed by topic and name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from adlens import jobs, models, streaming
from adlens.plans import estimates, performance, quality, reports, steps, tags

Query = Callable[..., DataFrame]
Topics = dict[str, dict[str, Query]]

TOPICS: Topics = {
    topic.__name__.rpartition(".")[2]: {
        name: getattr(topic, name) for name in topic.__all__
    }
    for topic in (
        reports,
        tags,
        quality,
        performance,
        estimates,
        models,
        jobs,
        streaming,
        steps,
    )
}

QUERIES: dict[str, Query] = {
    name: query for topic in TOPICS.values() for name, query in topic.items()
}
