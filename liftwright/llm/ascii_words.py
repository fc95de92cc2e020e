"""Lower-case words between ASCII separators, split from whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A-Z become a-z, every other ASCII character but a-z and 0-9 a space; the bytes of other characters stay.
TRANSLATION = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, as bytes in lists; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, offsets, data = texts.buffers()
    cuts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    plain = (data.to_pybytes()[cuts[0] : cuts[-1]] if data else b"").translate(TRANSLATION)
    texts = pa.StringArray.from_buffers(len(texts), pa.py_buffer(cuts - cuts[0]), pa.py_buffer(plain))
    words = pc.ascii_split_whitespace(texts)
    flat = words.flatten()
    full = pc.greater(pc.binary_length(flat), 0)  # a space at either end leaves an empty word
    ends = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    starts = words.offsets.to_numpy()
    return pa.ListArray.from_arrays(ends[starts - starts[0]].astype(np.int32), flat.filter(full).cast(pa.binary()))
