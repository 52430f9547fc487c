"""Rearrange texts so that a model learns to fill in their middle.

A text is cut in two places and its parts change order behind markers. All
texts of a batch lie in one buffer of bytes: a difference array holds, at the
first byte of each part, by how much the shift to its new place changes. The
running sum gives every byte its shift, one scatter builds all outputs, and one
gather by the same shifts, read from the markers, restores the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.llm.arrow import add_columns

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
PLAIN, PSM, SPM = range(3)
FORMS = ("plain", "psm", "spm")
#: Texts are rearranged together up to this many bytes; a longer one alone.
BATCH_BYTES = 4 << 20

LETTER = np.zeros(256, bool)
LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True


def draws(id: Column, seed: int = 1) -> list[Column]:
    """Four numbers below 2^32 for each id: the first digits of the SHA-256 of ``seed:id``. A null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: empty), and where each begins, with the end of the last."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def strings(data: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def shifts(size: int, starts: list[np.ndarray], moves: list[np.ndarray]) -> np.ndarray:
    """For each of ``size`` bytes, where it goes: the parts that start at ``starts`` move by ``moves``.

    Parts are given in the order in which they lie in each text. Empty parts
    share their start with the next part, and cancel out in the sum.
    """
    starts, moves = np.stack(starts, 1).ravel(), np.stack(moves, 1).ravel()
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(moves, prepend=0))
    return np.arange(size) + np.cumsum(change[:-1])


def unit_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The first byte of each run of ASCII letters and of each other character."""
    letter = LETTER[data]
    first = (data & 0xC0) != 0x80
    inside = letter[1:] & letter[:-1]
    first[1:][inside] = False
    own = begins[:-1][np.diff(begins) > 0]
    first[own] = True  # a run ends with its text
    return np.flatnonzero(first)


def characters(data: np.ndarray) -> np.ndarray:
    """The number of characters before each byte, and in all."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def find_marks(data: np.ndarray, begins: np.ndarray, mark: bytes) -> np.ndarray:
    """The first place of ``mark`` in each text, or -1."""
    places = np.flatnonzero((data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])) if len(data) > 2 else np.zeros(0, np.int64)
    at = np.searchsorted(places, begins[:-1])
    found = np.append(places, len(data))[at]
    return np.where(found + MARK <= begins[1:], found, -1)


def rearrange(texts: pa.Array, numbers: list[np.ndarray], plain_percent: int, spm_percent: int) -> list[pa.Array]:
    """Units, form, characters of prefix and middle, and the output of each text."""
    data, begins = buffers(texts)
    starts = np.append(unit_starts(data, begins), len(data))
    first = np.searchsorted(starts, begins)
    units = np.diff(first)
    places = np.sort([numbers[0] % (units + 1), numbers[1] % (units + 1)], axis=0)
    cut1, cut2 = (np.where(p < units, starts[np.minimum(first[:-1] + p, len(starts) - 1)], begins[1:]) for p in places)

    marked = np.any([find_marks(data, begins, m) >= 0 for m in (PREFIX, SUFFIX, MIDDLE)], axis=0)
    form = np.where((units == 0) | marked | (numbers[2] % 100 >= plain_percent), PLAIN, np.where(numbers[3] % 100 < spm_percent, SPM, PSM))
    changed = form != PLAIN
    lengths = np.diff(begins) + 3 * MARK * changed
    out_begins = np.concatenate([[0], np.cumsum(lengths)])
    prefix, middle, suffix = cut1 - begins[:-1], cut2 - cut1, begins[1:] - cut2

    # Where each part begins in the output, after its marker.
    at = out_begins[:-1]
    spm = form == SPM
    to_prefix = at + np.where(changed, MARK + np.where(spm, suffix + MARK, 0), 0)
    to_suffix = np.where(changed, at + MARK + np.where(spm, 0, prefix + MARK), at + prefix + middle)
    to_middle = np.where(changed, out_begins[1:] - middle, at + prefix)
    out = np.empty(out_begins[-1], np.uint8)
    out[shifts(len(data), [begins[:-1], cut1, cut2], [to_prefix - begins[:-1], to_middle - cut1, to_suffix - cut2])] = data
    for mark, part in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        out[part[changed, None] - MARK + np.arange(MARK)] = np.frombuffer(mark, np.uint8)

    count = characters(data)
    def chars(a: np.ndarray, b: np.ndarray) -> pa.Array:
        return pa.array(count[b] - count[a], pa.int64(), mask=~changed)

    return [pa.array(units, pa.int64()), pa.array(np.array(FORMS)[form], pa.string()), chars(begins[:-1], cut1), chars(cut1, cut2),
            strings(out, out_begins)]


def restore(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that ``rearrange`` was given, from its outputs and forms alone."""
    data, begins = buffers(outputs)
    changed, spm = forms != FORMS[PLAIN], forms == FORMS[SPM]
    p, s, m = (np.where(changed, find_marks(data, begins, mark), begins[:-1]) for mark in (PREFIX, SUFFIX, MIDDLE))
    mark = MARK * changed
    prefix = np.where(changed, np.where(spm, m, s) - p - mark, np.diff(begins))
    suffix = np.where(changed, np.where(spm, p, m) - s - mark, 0)
    middle = np.where(changed, begins[1:] - m - mark, 0)
    texts = np.concatenate([[0], np.cumsum(np.diff(begins) - 3 * mark)])
    at = texts[:-1]
    source = shifts(texts[-1], [at, at + prefix, at + prefix + middle], [p + mark - at, m + mark - at - prefix, s + mark - at - prefix - middle])
    return strings(data[source], texts)


def _in_parts(sizes: np.ndarray) -> list[slice]:
    """Slices of rows of up to ``BATCH_BYTES`` bytes together."""
    group = np.cumsum(sizes) // BATCH_BYTES
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
    return [slice(a, b) for a, b in zip(edges, edges[1:]) if b > a]


def fill_in_middle(docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 90,
                   spm_percent: int = 20, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Texts are cut between units: runs of ASCII letters and single other
    characters. ``form`` is ``psm`` (``<P>``prefix``<S>``suffix``<M>``middle),
    ``spm`` (``<S>``suffix``<P>``prefix``<M>``middle, ``spm_percent`` of those
    rearranged) or ``plain`` (unchanged). Plain are empty texts, null ones
    included, texts that hold a marker, and those whose draw is
    ``plain_percent`` or more. Cuts and form follow from the id and ``seed``
    alone, so repeated rows have equal results. The two lengths, in code
    points, are null for plain texts. Existing columns with these names are
    replaced, others stay.
    """
    asked = F.struct(F.col(text).alias("text"), *(d.alias(f"h{i}") for i, d in enumerate(draws(F.col(id), seed))))

    def start():
        def compute(rows: pa.StructArray) -> list[pa.Array]:
            texts, *numbers = rows.flatten()
            numbers = [n.to_numpy() for n in numbers]
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
            parts = [rearrange(texts[own], [n[own] for n in numbers], plain_percent, spm_percent) for own in _in_parts(sizes)]
            return [pa.concat_arrays(column) for column in zip(*parts)]

        return compute

    fields = T.StructType.fromDDL("n_units long, form string, prefix_chars long, middle_chars long, output string")
    return add_columns(docs, asked, fields.fields, start, keep)


def restore_texts(filled: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``filled`` with ``restored``, the text rebuilt from ``output`` and ``form``. Nulls give an empty text."""
    def start():
        def compute(rows: pa.StructArray) -> list[pa.Array]:
            outputs, forms = rows.flatten()
            forms = np.array(pc.fill_null(forms, FORMS[PLAIN]).to_pylist())
            sizes = pc.fill_null(pc.binary_length(outputs), 0).to_numpy()
            return [pa.concat_arrays([restore(outputs[own], forms[own]) for own in _in_parts(sizes)])]

        return compute

    return add_columns(filled, F.struct("output", "form"), [T.StructField("restored", T.StringType())], start, keep)
