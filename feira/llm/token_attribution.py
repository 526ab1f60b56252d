"""Token counts of a document's parts, from one encoding of the whole document.

Encoding parts one by one gives other tokens than the model will see, since
tokens can cross from one part into the next. Here the whole text is encoded once.
The tokens of a byte-level vocabulary tile the text, so their spans are running
sums of their lengths. Spans of tokens and parts are both in order, and a binary
search joins them. A token that crosses a boundary goes, whole, to the part that
holds most of its bytes; if two hold as much, to the earlier one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feira.llm.arrow import map_batches, strings
from feira.llm.byte_level import encoder
from feira.llm.tokenizer_files import read_vocabulary

SECTIONS = "doc_id long, section int, name string, n_bytes long, n_tokens long, n_crossing long"


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that each section gets, and those among them that reach into another one.

    Both tile the same text and are given by where they end, in ascending order.
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    owner = first.copy()
    for token in np.flatnonzero(first != last):
        inside = range(first[token], last[token] + 1)
        edges = [starts[token], *section_ends[first[token]:last[token]], token_ends[token]]
        owner[token] = inside[int(np.argmax(np.diff(edges)))]
    size = len(section_ends)
    return np.bincount(owner, minlength=size), np.bincount(owner[first != last], minlength=size)


def _count(batch: pa.RecordBatch, names: list[str], ranks: bytes) -> pa.RecordBatch:
    encoding = encoder(ranks)
    columns = [strings(batch.column(k + 1)) for k in range(len(names))]
    out = []
    for doc_id, *fields in zip(batch.column(0).to_pylist(), *columns):
        text = "\n".join(fields)
        parts = fields if len(names) > 1 else text.split("\n")
        sizes = np.array([len(part.encode()) + 1 for part in parts])
        sizes[-1] -= 1
        ids = np.array(encoding.encode(text), np.int64)
        tokens, crossing = attribute(np.cumsum(encoding.lengths[ids]), np.cumsum(sizes)) if len(ids) else (0 * sizes, 0 * sizes)
        out.append((np.full(len(parts), -1 if doc_id is None else doc_id), np.full(len(parts), doc_id is None),
                    np.arange(len(parts)), sizes, tokens, crossing))
    doc_ids, null_ids, section, sizes, tokens, crossing = map(np.concatenate, zip(*out))
    named = pa.array([names[k] for k in section] if len(names) > 1 else [names[0]] * len(section), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64(), mask=null_ids), pa.array(section, pa.int32()), named,
         *(pa.array(x, pa.int64()) for x in (sizes, tokens, crossing))], [x.split()[0] for x in SECTIONS.split(", ")])


def count_section_tokens(documents: DataFrame, fields: tuple[str, ...] = ("text",), ranks: bytes | None = None) -> DataFrame:
    """Tokens of each line of a text, or of each field of a record.

    With one field, its lines are the sections; with several, the record is the
    fields joined by line breaks, and they are the sections. A line break belongs
    to the section before it. One row for each section: doc_id, section (from 0),
    name (the field's), n_bytes, n_tokens, and n_crossing, the tokens counted here
    that reach into another section. n_tokens adds up to the tokens of the whole.
    Null and empty texts have one section with no tokens. Repeated rows give
    repeated rows.
    """
    ranks = ranks or read_vocabulary("byte_bpe_50k.tiktoken")
    return map_batches(documents.select("doc_id", *fields), _count, SECTIONS, list(fields), ranks)
