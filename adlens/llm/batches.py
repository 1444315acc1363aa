"""Split Arrow batches of texts into chunks of bounded size."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of `texts`, each under `max_bytes` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique((sizes.cumsum() - sizes) // max_bytes, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )
