"""Removing passages of lines that other documents already hold.

A passage is a run of neighbouring lines with 50 words or more. Texts are first cut
into small chunks of lines: hashes rolling over the line hashes choose the
boundaries, so equal lines are cut alike wherever they stand, and every passage
holds at least one whole chunk. Only around chunks that occur twice in the corpus
are passages looked at: the shortest one that begins at each line and the shortest
one that ends there, which together cover any longer run that two documents share.
They are compared byte by byte; the occurrence in the smallest doc_id stays and
every other one is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgestar.llm.tables import row_key, staged
from lodgestar.llm.text import utf8_texts, with_text_columns

# Lines of this many words are chunks of their own. A passage without any has at least
# eight lines with words, enough for a whole chunk between rolling boundaries.
LONG_LINE = 8
_CHUNKS = "chunks array<struct<start: int, hash: bigint>>"
_PASSAGES = "passages array<struct<start: int, lines: int, passage: string>>"


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def line_chunks(lines: list[bytes], words: list[int]) -> list[tuple[int, int, int]]:
    """Content-defined chunks of a text's lines: (first line, line after the last, signed 64-bit hash).

    A hash rolls over every two neighbouring lines with words; a chunk of short lines
    ends wherever it is not higher than both hashes beside it.
    """
    held = [i for i, n in enumerate(words) if n]
    hashes = [xxhash.xxh64_intdigest(lines[i]) for i in held]
    rolling = [(before * 31 + own) % (1 << 64) for before, own in zip([0, *hashes], hashes)]
    chunks, first = [], 0
    for at, line in enumerate(held):
        last = at + 1 == len(held)
        if (last or words[line] >= LONG_LINE or words[held[at + 1]] >= LONG_LINE or at == 0
                or not rolling[at - 1] < rolling[at] > rolling[at + 1]):
            value = hashes[at] if first == at else xxhash.xxh64_intdigest(str(hashes[first:at + 1]))
            chunks.append((held[first], line + 1, _signed(value)))
            first = at + 1
    return chunks


def repeated_areas(chunks: list[tuple[int, int, int]], repeated: set[int]) -> list[tuple[int, int]]:
    """Where passages that are shared with other texts can lie: (first line, line after the last).

    ``repeated`` names the first lines of chunks that occur elsewhere. A shared passage
    consists of such chunks and may end within the chunk of several lines beside them.
    """
    areas = []
    for i, (start, end, _) in enumerate(chunks):
        if start not in repeated:
            continue
        if i and chunks[i - 1][0] not in repeated and chunks[i - 1][1] - chunks[i - 1][0] > 1:
            start = chunks[i - 1][0]
        if i + 1 < len(chunks) and chunks[i + 1][0] not in repeated and chunks[i + 1][1] - chunks[i + 1][0] > 1:
            end = chunks[i + 1][1]
        beside = areas and (areas[-1][1] >= start or i and chunks[i - 1][0] in repeated)
        areas[-1:] = [(areas[-1][0], end)] if beside else [*areas[-1:], (start, end)]
    return areas


def shortest_passages(words: list[int], passage_words: int = 50) -> list[tuple[int, int]]:
    """The shortest passages among lines with so many words: (first line, line after the last).

    They overlap, and begin and end with lines that hold words.
    """
    found = set()
    end = held = 0
    for start, own in enumerate(words):
        while end < len(words) and held < passage_words:
            held += words[end]
            end += 1
        if held < passage_words:
            break
        if own:
            found.add((start, end))
        held -= own
    start = held = 0
    for end, own in enumerate(words, 1):
        held += own
        while held - words[start] >= passage_words:
            held -= words[start]
            start += 1
        if own and held >= passage_words:
            found.add((start, end))
    return sorted(found)


def passages_near(text: bytes, repeated: list[int]) -> list[dict]:
    """The shortest passages of a text in the areas around its repeated chunks."""
    lines = text.split(b"\n")
    words = [len(line.split()) for line in lines]
    return [{"start": first + start, "lines": end - start, "passage": b"\n".join(lines[first + start:first + end])}
            for first, last in repeated_areas(line_chunks(lines, words), set(repeated))
            for start, end in shortest_passages(words[first:last])]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every occurrence but the first of a passage: row_key, start, lines, first_doc_id.

    ``docs`` needs row_key, doc_id and text. Where a text repeats a few lines over
    and over, an occurrence that shares lines with the first one is part of it.
    """
    def chunked(texts):
        found = []
        for text in texts:
            lines = text.split(b"\n")
            found.append([{"start": start, "hash": value}
                          for start, _, value in line_chunks(lines, [len(line.split()) for line in lines])])
        return [pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("hash", pa.int64())])))]

    chunks = staged(with_text_columns(docs.select("row_key", "text"), "text", _CHUNKS, chunked,
                                      keep_text=False).selectExpr("row_key", "inline(chunks)"),
                    "line-chunks")
    # A row that was delivered twice repeats its places, not its chunks.
    place = F.struct("row_key", "start")
    repeated = chunks.groupBy("hash").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high")
    wanted = (chunks.join(repeated.select("hash"), "hash").groupBy("row_key")
              .agg(F.collect_set("start").alias("repeated")))
    near = docs.select("row_key", "doc_id", "text").join(wanted, "row_key").select("row_key", "doc_id", "text", "repeated")
    schema = StructType.fromDDL(f"row_key bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_PASSAGES}")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("lines", pa.int32()), ("passage", pa.binary())]))
    named = pa.list_(pa.struct([("start", pa.int32()), ("lines", pa.int32()), ("passage", pa.string())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [passages_near(text, starts)
                     for text, starts in zip(utf8_texts(batch.column(2)), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind).cast(named)],
                                             names=schema.names)

    passages = near.mapInArrow(cut, schema).selectExpr("row_key", "doc_id", "inline(passages)")
    place = F.struct("doc_id", "row_key", "start")
    passages = staged(passages.select(F.xxhash64("passage").alias("hash"), "passage", "lines", place.alias("place")),
                      "passages")
    first = (passages.groupBy("hash", "passage")
             .agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .where("first <> last").drop("last"))
    part_of_first = ((F.col("place.row_key") == F.col("first.row_key"))
                     & (F.col("place.start") < F.col("first.start") + F.col("lines")))
    return (passages.join(first, ["hash", "passage"]).where(~part_of_first)
            .select("place.row_key", "place.start", "lines", F.col("first.doc_id").alias("first_doc_id")))


def without_lines(text: bytes, spans: list[dict] | None) -> tuple[bytes, int, list[dict] | None]:
    """The text without the lines of the spans, how many lines went, and the spans joined.

    ``spans`` are in order of their start. Those that repeat the same document are
    joined if they overlap or only blank lines lie between them, which go too.
    """
    if not spans:
        return text, 0, spans
    lines = text.split(b"\n")
    joined, last = [], {}
    for span in spans:
        before, end = last.get(span["first_doc_id"]), span["start"] + span["lines"]
        if before and not any(line.split() for line in lines[before["start"] + before["lines"]:span["start"]]):
            before["lines"] = max(before["lines"], end - before["start"])
        else:
            last[span["first_doc_id"]] = dict(span)
            joined.append(last[span["first_doc_id"]])
    gone = set()
    for span in joined:
        gone.update(range(span["start"], span["start"] + span["lines"]))
    return b"\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone), joined


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Append clean_text, removed_lines and removed to every document.

    ``removed`` lists (start, lines, first_doc_id) of each run of lines taken out.
    Null and empty texts stay as they are. Rows equal in doc_id and text are one
    document delivered twice and are edited alike. A document that holds nothing
    new ends up with an empty text.
    """
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", "text",
                        row_key("doc_id", "text").alias("row_key"))
    distinct = keyed.select("row_key", "doc_id", "text")
    removed = (repeated_passages(distinct).groupBy("row_key")
               .agg(F.sort_array(F.collect_set(F.struct("start", "lines", "first_doc_id")))
                    .alias("removed")))
    joined = keyed.select("doc", "row_key").join(removed, "row_key", "left").select("doc", "removed")
    schema = StructType.fromDDL("clean_text string, removed_lines int")
    out = StructType(joined.schema.fields + schema.fields)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field("text")
            edited = [without_lines(text, spans)
                      for text, spans in zip(utf8_texts(texts), batch.column(1).to_pylist())]
            clean = pa.array([None if missing else text for (text, *_), missing
                              in zip(edited, texts.is_null().to_pylist())], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([spans for *_, spans in edited], batch.column(1).type),
                 clean.cast(pa.string()), pa.array([n for _, n, _ in edited], pa.int32())],
                names=out.names)

    return joined.mapInArrow(rewrite, out)
