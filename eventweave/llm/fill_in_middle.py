"""Fill-in-the-middle training texts.

A document is cut into prefix, middle and suffix, which are put in another order
with markers between them, so that a model learns to write the middle from both
sides.  A batch of texts goes through one pipeline of Arrow functions: texts are
split into lists of characters, the lists are flattened with the number of the text
each character came from, characters are told apart by their place in the text, and
each role's characters are gathered into lists again and joined.  No Python code
runs for each character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.batches import portions
from eventweave.llm.scratch import whole_text
from eventweave.sources.tables import read_table

MARKERS = ("<P>", "<S>", "<M>")
PIECE_BYTES = 1 << 20
# Random numbers of a document: for both cuts, whether it is changed, and its form.
DRAWS = ("h1", "h2", "h3", "h4")
RESULT = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def split_characters(texts: pa.StringArray) -> pa.ListArray:
    """Each text as the list of its characters; the data is not copied."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    # Bytes that continue a UTF-8 character start with the bits 10.
    starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
    ends = pa.py_buffer(np.r_[starts, len(data)].astype(np.int32))
    units = pa.StringArray.from_buffers(len(starts), ends, pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets - offsets[0]).astype(np.int32)), units)


def cut_units(units: pa.ListArray, first: pa.Array, second: pa.Array) -> list[pa.Array]:
    """Join each list's units before ``first``, from there to before ``second``, and after."""
    parent = pc.list_parent_indices(units)
    flat = pc.list_flatten(units)
    place = pc.subtract(pa.array(np.arange(len(flat))), units.offsets.cast(pa.int64()).take(parent))
    in_prefix = pc.less(place, first.take(parent))
    in_suffix = pc.greater_equal(place, second.take(parent))
    out = []
    for role in (in_prefix, pc.invert(pc.or_(in_prefix, in_suffix)), in_suffix):
        counts = np.bincount(parent.filter(role).to_numpy(), minlength=len(units))
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), flat.filter(role))
        out.append(pc.binary_join(lists, ""))
    return out


def _pieces(texts: pa.StringArray, most: int) -> list[pa.StringArray]:
    """The texts as they are, or a single text above ``most`` bytes in pieces cut between characters."""
    if len(texts) != 1 or len(data := texts[0].as_buffer().to_pybytes()) <= most:
        return [texts]
    cuts = [0]
    while cuts[-1] < len(data):
        end = cuts[-1] + most
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        cuts.append(min(end, len(data)))
    return [pa.array([data[a:b].decode()]) for a, b in pairwise(cuts)]


def _rearranged(
    markers: tuple[str, str, str],
    changed: int,
    suffix_first: int,
    piece_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_mark, last_mark, middle_mark = markers
    for batch in batches:
        for some in portions(batch, "text", piece_bytes):
            texts = some["text"]
            h1, h2, h3, h4 = (some[name].to_numpy() for name in DRAWS)
            pieces = _pieces(texts, piece_bytes)
            sizes = [pc.utf8_length(piece).to_numpy().astype(np.int64) for piece in pieces]
            n, before, cut = sum(sizes), 0, []
            first, second = np.sort([h1 % (n + 1), h2 % (n + 1)], axis=0)
            for piece, size in zip(pieces, sizes, strict=True):
                cut.append(cut_units(split_characters(piece), pa.array(first - before), pa.array(second - before)))
                before = before + size
            prefix, middle, suffix = (pc.binary_join_element_wise(*role, "") for role in zip(*cut, strict=True))
            plain = pc.or_(pc.equal(pc.binary_length(texts), 0), pa.array(h3 % 100 >= changed))
            for marker in markers:
                plain = pc.or_(plain, pc.match_substring(texts, marker))
            turned = pa.array(h4 % 100 < suffix_first)
            start = pc.binary_join_element_wise(first_mark, prefix, "")
            end = pc.binary_join_element_wise(last_mark, suffix, "")
            output = pc.binary_join_element_wise(
                pc.if_else(turned, end, start), pc.if_else(turned, start, end), middle_mark, middle, ""
            )
            none = pa.scalar(None, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    some["doc_id"],
                    pa.array(n),
                    pc.if_else(plain, "plain", pc.if_else(turned, "spm", "psm")),
                    pc.if_else(plain, none, pa.array(first)),
                    pc.if_else(plain, none, pa.array(second - first)),
                    pc.if_else(plain, texts, output),
                ],
                [column.split()[0] for column in RESULT.split(", ")],
            )


def fill_in_middle(
    docs: DataFrame,
    markers: tuple[str, str, str] = MARKERS,
    changed: int = 90,
    suffix_first: int = 20,
    seed: int = 1,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Rearrange ``changed`` percent of the texts of ``docs``, rows ``doc_id, text``.

    Of those, ``suffix_first`` percent have the form ``spm`` (suffix, prefix, middle) and the
    rest ``psm``; ``markers`` stand before prefix, suffix and middle.  Both cuts fall
    between any two characters with equal chance.  They depend on ``seed`` and
    ``doc_id`` alone, so a rerun gives the same texts.

    Texts that are null, empty or hold a marker stay as they are, in the form
    ``plain``.  Repeated ids are cut alike, and a null id is a value like others.
    Other columns are ignored.  Long texts pass in pieces of ``piece_bytes``.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``.
    """
    heads = {marker[:1] for marker in markers}
    if any(b.startswith(a) for a, b in permutations(markers, 2)) or any(h in m[1:] for h in heads for m in markers):
        raise ValueError("no marker may begin another one, or hold a marker's first character further on")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    rows = docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"), whole_text(docs).alias("text"), draw.alias("draw")
    ).select(
        "doc_id",
        "text",
        *(F.conv(F.substring("draw", 8 * i + 1, 8), 16, 10).cast("bigint").alias(name) for i, name in enumerate(DRAWS)),
    )
    return rows.mapInArrow(partial(_rearranged, markers, changed, suffix_first, piece_bytes), RESULT)


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of an output of :func:`fill_in_middle`."""
    # No text that was rearranged holds a marker, so each splits the output once.
    parts = F.split(output, "|".join(map(re.escape, markers)))
    turned = F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "plain", output).when(form == "spm", turned).otherwise(F.concat(parts[1], parts[3], parts[2]))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all ``documents``, and digest the outputs and the texts restored from them."""
    out = fill_in_middle(read_table(spark, data_dir, "documents"))
    return out.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.encode("output", "utf-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(restored_text(F.col("output"), F.col("form")), "utf-8"), 256).alias("restored_sha256"),
    )
