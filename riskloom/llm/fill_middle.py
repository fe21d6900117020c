"""Fill-in-the-middle training texts: a text is cut in three, and its middle moves to the end.

A model trained on such texts learns to write what stands between a given prefix and
suffix. Sentinels mark the three parts, so that the text can be put together again. The form
and the two cuts of a text follow from its id alone and are the same in every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import slices, text_of
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

#: What stands before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")

#: Of 100 texts, how many are rearranged, and how many of those start with the suffix.
REARRANGED_OF_100, SUFFIX_FIRST_OF_100 = 90, 20

#: Texts are rearranged together up to about this size; each character takes some 40 bytes meanwhile.
SLICE_BYTES = 1 << 20


def characters(texts: pa.Array) -> pa.ListArray:
    """Each text as the list of its characters, which share the bytes of ``texts``; null gives an empty list."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    own = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    # Every byte but a continuation byte of UTF-8 starts a character.
    starts = np.append(np.flatnonzero((own & 0xC0) != 0x80) + offsets[0], offsets[-1]).astype(np.int32)
    units = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts[:-1], offsets).astype(np.int32)), units)


def three_parts(texts: pa.Array, low: pa.Array, high: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, cut after ``low`` and ``high`` characters."""
    units = characters(texts)
    size = pc.list_value_length(units)
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    ordinal = pc.subtract(pa.array(np.arange(len(flat), dtype=np.int32)), units.offsets[:-1].take(parent))
    after = [pc.greater_equal(ordinal, edge.take(parent)) for edge in (low, high)]
    roles = [pc.invert(after[0]), pc.and_not(after[0], after[1]), after[1]]
    lengths = [low, pc.subtract(high, low), pc.subtract(size, high)]
    parts = []
    for role, length in zip(roles, lengths):
        ends = np.append(0, np.cumsum(length.to_numpy(zero_copy_only=False))).astype(np.int32)
        parts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), flat.filter(role)), ""))
    return parts


def _rearranged(sentinels: tuple[str, str, str]):
    before_prefix, before_suffix, before_middle = sentinels

    @F.arrow_udf("string")
    def rearrange(text: pa.Array, low: pa.Array, high: pa.Array, suffix_first: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text, low, high, suffix_first], ["text", "low", "high", "suffix_first"])
        done = []
        for part in slices(batch, "text", SLICE_BYTES):
            prefix, middle, suffix = three_parts(*part.columns[:3])
            done.append(pc.if_else(
                part.column("suffix_first"),
                pc.binary_join_element_wise(before_suffix, suffix, before_prefix, prefix, before_middle, middle, ""),
                pc.binary_join_element_wise(before_prefix, prefix, before_suffix, suffix, before_middle, middle, ""),
            ))
        return pa.concat_arrays(done) if done else pa.array([], pa.string())

    return rearrange


def fill_in_middle(
    docs: DataFrame,
    seed: str = "1",
    rearranged: int = REARRANGED_OF_100,
    suffix_first: int = SUFFIX_FIRST_OF_100,
    sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """Rearrange whole texts for training on filling in the middle.

    Reads ``doc_id`` and ``text``; null counts as empty. Returns one row per input row, repeated
    ones too: ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` (null
    if plain) and ``output``. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain``: the text itself, if it is empty, quotes a sentinel or is drawn to stay as it is.
    Draws and cuts come from a digest of ``seed`` and ``doc_id``; another seed gives other ones.
    Rows with a null ``doc_id`` share one draw.

    Nothing is shuffled. A text's characters are handled in one task.
    """
    if len({s[:1] for s in sentinels} - {""}) != 1 or any(sentinels[0][0] in s[1:] for s in sentinels):
        raise ValueError("all sentinels need the same first character, and nowhere else")
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select("doc_id", text_of("text").alias("text"), digest.alias("digest"))
    draw = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    rows = rows.withColumn("n", F.char_length("text").cast("bigint"))
    cuts = [draw[i] % (F.col("n") + 1) for i in range(2)]
    plain = (F.col("n") == 0) | (draw[2] % 100 >= rearranged)
    for sentinel in sentinels:
        plain = plain | F.contains("text", F.lit(sentinel))
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", "n", F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high"), form.alias("form"))
    moved = F.col("form") != "plain"
    # Plain texts don't go to Python.
    given = [F.when(moved, F.col(c)).otherwise(F.lit(0)).cast("int") for c in ("low", "high")]
    output = _rearranged(sentinels)(F.when(moved, F.col("text")).otherwise(F.lit("")), *given, F.col("form") == "spm")
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.when(moved, F.col("low")).alias("prefix_chars"),
        F.when(moved, F.col("high") - F.col("low")).alias("middle_chars"),
        F.when(moved, output).otherwise(F.col("text")).alias("output"),
    )


def restored_text(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""

    def part(sentinel: str) -> Column:
        rest = F.substring_index(output, sentinel, -1)
        for other in sentinels:
            rest = F.substring_index(rest, other, 1)
        return rest

    prefix, suffix, middle = map(part, sentinels)
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))


def documents_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' rearranged texts and of the texts restored from them."""
    rows = fill_in_middle(read_table(spark, root, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
