"""Command-line entry point for the corpus queries."""

from adlens.cli import main
from adlens.llm import queries

TOPICS = {"corpus": {name: getattr(queries, name) for name in queries.__all__}}

if __name__ == "__main__":
    main(topics=TOPICS)
