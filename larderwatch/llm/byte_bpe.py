"""Byte-level BPE encoding and decoding, with long texts processed in overlapping chunks.

A regex first pre-tokenizes each text into *pieces*, which are then encoded independently. Long texts are split into
overlapping chunks that are pre-tokenized in parallel across the cluster. A chunk that starts mid-piece gets its
first boundaries wrong. However, the regex has no lookbehind, so once a chunk shares a boundary with the preceding
text, all of its later boundaries are correct. The two are stitched together at that shared boundary.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larderwatch.llm import arrays, frames
from larderwatch.llm.bpe_vocabulary import Vocabulary
from larderwatch.operators.joins import skew_safe_join

# Letters and numbers added after Unicode 16. The regex module recognizes them, but tiktoken treats them as symbols.
_NEWER_UNICODE_LETTERS = (
    r"\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DF1\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2\U00016FF3"
    r"\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4\U0001E6E5"
    r"\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E"
    r"\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
_NEWER_UNICODE_NUMBERS = r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016FF4-\U00016FF6"
# Listing a-z first is a fast path that lets most characters skip the full check.
_LETTER = rf"[a-z[\p{{L}}--[{_NEWER_UNICODE_LETTERS}]]]"
_NUMBER = rf"[\p{{N}}--[{_NEWER_UNICODE_NUMBERS}]]"
# The pre-tokenizer pattern for the rank files: contractions, letters, digits, other symbols, whitespace.
PRETOKENIZER_PATTERN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{_LETTER}+| ?{_NUMBER}+| ?[^\s{_LETTER}{_NUMBER}]+|\s+(?!\S)|\s+",
    regex.VERSION1,
)
# Number of characters after a piece that can affect where it ends.
_LOOKAHEAD = 2
# Each distinct piece is encoded once per batch, so larger batches save work.
_BATCH_BYTES = 1 << 21


def sure_boundaries(chunk: str) -> list[int]:
    """Return the start offsets of a chunk's pieces, excluding those that text after the chunk could change."""
    boundaries = list(
        accumulate(map(len, PRETOKENIZER_PATTERN.findall(chunk)), initial=0)
    )
    return boundaries[: bisect_left(boundaries, len(chunk) - _LOOKAHEAD + 1)]


def stitched_pieces(text: str, chunks: Iterable[list[int]]) -> list[str]:
    """Split a text into pieces using each chunk's candidate boundaries, given in order as offsets into the text.

    If a chunk's boundaries don't align within the overlap, the text is pre-tokenized sequentially until they do.
    """
    boundaries = [0]
    for candidates in chunks:
        while (idx := bisect_left(candidates, boundaries[-1])) < len(candidates):
            if candidates[idx] == boundaries[-1]:
                boundaries += candidates[idx + 1 :]
                break
            boundaries.append(PRETOKENIZER_PATTERN.match(text, boundaries[-1]).end())
    return [
        text[start:end] for start, end in pairwise(boundaries)
    ] + PRETOKENIZER_PATTERN.findall(text, boundaries[-1])


def _chunk_boundaries(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return one row per distinct text ``digest``, with each chunk's candidate boundaries in ``chunks``."""
    bodies = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}+"), 0)

    def append_overlap(body: Column, index: Column) -> Column:
        return F.concat_ws(
            "", body, F.substring(F.get("bodies", index + 1), 1, overlap_chars)
        )

    def find_boundaries(chunks: pa.Array) -> pa.Array:
        return pa.array(map(sure_boundaries, chunks.to_pylist()), pa.list_(pa.int32()))

    indexed_chunks = F.posexplode(F.transform("bodies", append_overlap)).alias(
        "number", "text"
    )
    # This shuffle both distributes a text's chunks across partitions and deduplicates the chunks of repeated texts.
    chunks_df = (
        texts_df.withColumn("bodies", bodies)
        .select("digest", indexed_chunks)
        .distinct()
    )
    boundaries_df = chunks_df.withColumn(
        "found", frames.map_texts(find_boundaries, "array<int>")
    )
    absolute_boundaries = F.transform(
        "found", lambda boundary: boundary + F.col("number") * chunk_chars
    ).alias("boundaries")
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("number", absolute_boundaries))
    )
    return boundaries_df.groupBy("digest").agg(
        sorted_chunks["boundaries"].alias("chunks")
    )


def _encode(
    batch: pa.StructArray, vocabulary: Vocabulary, decode: bool
) -> Iterator[pa.Array]:
    for batch_slice in frames.text_batch_slices(batch.field("text"), _BATCH_BYTES):
        texts, chunks = batch[batch_slice].flatten()
        candidates = (
            [chunk.values.to_numpy().tolist() for chunk in text_chunks]
            for text_chunks in chunks
        )
        text_pieces = [
            pa.array(split, pa.large_string())
            for split in map(stitched_pieces, texts.to_pylist(), candidates)
        ]
        pieces = pa.concat_arrays(text_pieces).dictionary_encode()
        ids = vocabulary.encode(pieces.dictionary).take(pieces.indices)
        ids = pa.ListArray.from_arrays(
            ids.offsets.take(arrays.lengths_to_offsets(list(map(len, text_pieces)))),
            ids.values,
        )
        yield arrays.to_struct_array(
            token_ids=ids, **({"decoded": vocabulary.decode(ids)} if decode else {})
        )


def encode_texts(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 1 << 15,
    overlap_chars: int = 256,
    decode: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each full ``text``, without special tokens.

    The result is independent of chunk size and overlap. Texts that fit in one chunk are not shuffled. Null or empty
    texts produce no ids, and duplicate rows are each encoded. With ``decode``, the same worker also adds the output
    of :func:`decode_ids`, which avoids a second round trip between Spark and Python.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)
    text = frames.text_or_empty()
    digest_col = frames.temp_column_name()
    chunks_col = frames.temp_column_name()
    is_long = (F.octet_length(text) > chunk_chars) & (F.length(text) > chunk_chars)

    long_df = docs_df.filter(is_long).withColumn(digest_col, F.sha2(text, 256))
    texts_df = long_df.select(F.col(digest_col).alias("digest"), text.alias("text"))
    boundaries_df = _chunk_boundaries(texts_df, chunk_chars, overlap_chars).toDF(
        digest_col, chunks_col
    )
    long_df = skew_safe_join(
        long_df, frames.checkpoint(boundaries_df, "boundaries"), on=[digest_col]
    ).drop(digest_col)
    short_df = docs_df.filter(~is_long).withColumn(
        chunks_col, F.array().cast("array<array<int>>")
    )

    udf_input = F.struct(text.alias("text"), F.col(chunks_col).alias("chunks"))
    schema = "token_ids array<int>" + ", decoded binary" * decode
    encoded = frames.map_column(
        udf_input, lambda batch: _encode(batch, broadcast_vocab.value, decode), schema
    )
    return frames.with_struct_fields(short_df.union(long_df), encoded).drop(chunks_col)


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A partial token sequence may not be valid UTF-8.

    A null or empty list decodes to empty bytes. An out-of-vocabulary id fails the job.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(ids: pa.ListArray) -> Iterator[pa.Array]:
        sizes = np.asarray(ids.value_lengths()) + 1
        return (
            broadcast_vocab.value.decode(ids[batch_slice])
            for batch_slice in arrays.batch_slices(sizes, frames.BATCH_BYTES)
        )

    ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    return df.withColumn("decoded", frames.map_column(ids, decode, "binary"))
