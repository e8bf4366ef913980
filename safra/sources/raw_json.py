"""Landed raw quote records: parsing, reading landed JSON files, writing them.

A record is one JSON object with the keys below. Every key is read by name
with an explicit type test (a string key that holds a number is null, not
"5"); only ``preco`` may be a number or a string, and which one it was is kept.
Records are parsed once into Spark's VARIANT and the fields are taken from it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.functions.prices import PRICE_TYPE, json_number, json_string

# Keys of a landed record that hold text.
TEXT_KEYS = ["produto", "regiao", "data_referencia", "unidade", "data_coleta"]
PRICE_KEY = "preco"


def evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once a row.

    Spark puts an ordinary column's expression in every place that uses the column, so records would be parsed again for each
    test of each field. It doesn't do that with generated columns.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def parse_records(raw: DataFrame, record: str = "record") -> DataFrame:
    """Add ``v`` (the parsed record) and ``is_object`` (valid JSON object) to landed rows.

    Spark's parser stops after the first value and accepts whatever follows. A record therefore
    also has to parse as the only element of an array and as a member of an object, which text behind it
    prevents. Of a repeated key the last value counts, as most JSON parsers have it; the session setting for that is
    made here. Rows that are parsed already are returned as they are.
    """
    from safra.operators.parallel import spread
    if {"v", "is_object"} <= set(raw.columns):
        return raw
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(record)
    alone = F.size(F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")) == 1
    member = F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}"))).isNotNull()
    # An object whose only closing brace is the text's last character has nothing behind it.
    flat = text.startswith("{") & (F.instr(text, "}") == F.char_length(text))
    is_object = F.when(flat, F.col("v").isNotNull()).otherwise(F.schema_of_variant(F.col("v")).startswith("OBJECT") & alone & member)
    parsed = evaluated_once(spread(raw), v=F.try_parse_json(text))
    return evaluated_once(parsed, is_object=F.coalesce(is_object, F.lit(False)))


def field(name: str) -> Column:
    """A text key of the parsed record ``v``; missing, null or non-string gives null."""
    return json_string(F.col("v"), f"$.{name}")


def typed_fields(parsed: DataFrame) -> DataFrame:
    """Valid records reduced to their typed fields, each taken from the variant once.

    Columns: file_name, file_pos, record, produto, regiao, data_referencia,
    unidade, data_coleta (strings or null), price_number (``decimal(12,2)``
    half-up, null unless ``preco`` is a JSON number) and price_text.
    """
    return record_fields(parsed.filter("is_object")).drop("is_object")


def record_fields(parsed: DataFrame) -> DataFrame:
    """Every parsed row with ``is_object`` and the columns of :func:`typed_fields`, which only count where that is true."""
    return evaluated_once(parsed.select("file_name", "file_pos", "record", "v", "is_object"), **{k: field(k) for k in TEXT_KEYS},
                          price_number=json_number(F.col("v"), "$.preco", PRICE_TYPE), price_text=json_string(F.col("v"), "$.preco")).drop("v")


def read_raw_json(raw: DataFrame) -> DataFrame:
    """Typed view of landed records; invalid records are skipped, repeats kept.

    ``price_number`` holds ``preco`` when it is a JSON number, ``price_text``
    when it is a string. Text values are returned exactly as landed.
    """
    parsed = parse_records(raw).filter("is_object")
    return parsed.select(
        "file_name", "file_pos", field("produto").alias("produto"), field("regiao").alias("regiao"),
        field("data_referencia").alias("data_referencia"),
        json_number(F.col("v"), "$.preco").alias("price_number"),
        json_string(F.col("v"), "$.preco").alias("price_text"),
        field("unidade").alias("unidade"), field("data_coleta").alias("data_coleta"))


_SPACE = re.compile(r"[ \t\r\n]*")


def split_records(pieces: Iterable[str]) -> Iterator[str]:
    """The records of a landed file, as written: the elements of a JSON array, or the non-empty lines of JSON Lines.

    The file's text comes in pieces, cut anywhere, and only the record at hand is kept. What follows the last readable element of
    a damaged array is a record of its own, so it can be set aside as invalid.
    """
    pieces, text = iter(pieces), ""
    while _SPACE.match(text).end() == len(text):
        piece = next(pieces, None)
        if piece is None:
            break
        text += piece
    at = _SPACE.match(text).end()
    if text[at:at + 1] != "[":
        line = []
        for piece in chain([text], pieces):
            first, *others = piece.split("\n")  # JSON texts may hold other line breaks
            line.append(first)
            if others:
                yield from filter(str.strip, ["".join(line), *others[:-1]])
                line = [others[-1]]
        yield from filter(str.strip, ["".join(line)])
        return
    decode, at = json.JSONDecoder().raw_decode, at + 1
    while True:
        at = _SPACE.match(text, at).end()
        if text[at:at + 1] == "]":
            return
        try:
            _, end = decode(text, at)
            after = _SPACE.match(text, end).end()
            complete = text[after:after + 1] in (",", "]")
        except ValueError:
            complete = False
        if complete:
            yield text[at:end]
            at = after + (text[after] == ",")
            continue
        # The element goes on in the next pieces, unless it is damaged. Twice the text for each new attempt keeps their sum in proportion.
        more, size = [text[at:]], 0
        for piece in pieces:
            more.append(piece)
            size += len(piece)
            if size > len(more[0]):
                break
        text, at = "".join(more), 0
        if not size:
            yield text or "["
            return


def _pieces(rows: Iterator[tuple[str, pa.RecordBatch]]) -> Iterator[str]:
    """The text of one file from its parts between closing braces. Whether a brace ends it shows in its size; a byte order mark (3 bytes) is left out."""
    read, brace = 0, ""
    for _, part in rows:
        yield brace + "}".join(part["value"].to_pylist())
        read, brace = read + part.num_rows + pc.sum(part["bytes"]).as_py(), "}"
        size = part["size"][0].as_py()
    if read in (size, size - 3):
        yield "}"


def _by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        at = 0
        for run in pc.run_end_encode(batch["path"]).run_ends.to_pylist() if batch.num_rows else []:
            yield batch["path"][at].as_py(), batch.slice(at, run - at)
            at = run


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, rows in groupby(_by_file(batches), key=itemgetter(0)):
        name, records, first = unquote(path.rpartition("/")[2]), split_records(_pieces(rows)), 0
        while part := list(islice(records, 10_000)):
            yield pa.RecordBatch.from_arrays([
                pa.array([name] * len(part), pa.string()), pa.array(range(first, first + len(part)), pa.int32()),
                pa.array(part, pa.string())], names=["file_name", "file_pos", "record"])
            first += len(part)


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON files under ``path`` as (file_name, file_pos, record) rows.

    Accepts files holding one JSON array of records and JSON Lines files. Only ``.json`` files count; a folder
    without any gives no rows. Files may have any size: their text reaches the task that splits it in small parts, cut at closing braces.
    The records are stored, so that files are split once however often the rows are used.
    """
    from safra.llm.tables import stored
    parts = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").text(path, lineSep="}") \
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row"), F.octet_length("value").alias("bytes"), "value")
    ordered = parts.repartition("path").sortWithinPartitions("path", "block", "row")
    return stored(ordered.mapInArrow(_split_files, "file_name string, file_pos int, record string"), "landed_records")


def read_landed_json_dir(spark: SparkSession, path: str) -> DataFrame:
    """Landed files under ``path`` as (file_name, file_pos, record), empty when none exist."""
    from safra.sources.files import path_exists
    if not path_exists(spark, path):
        return spark.createDataFrame([], "file_name string, file_pos int, record string")
    try:
        return read_landed_files(spark, path)
    except Exception as exc:  # an existing folder with no .json file
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], "file_name string, file_pos int, record string")
        raise


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Records landed by the scraper, read back with the product and run of their data set.

    The scraper writes a record a line, so Spark splits files of any size between tasks.
    """
    from safra.sources.files import path_exists
    cols = ("product string, run_id string, produto string, regiao string, data_referencia string, "
            "preco double, unidade string, data_coleta string")
    if not path_exists(spark, path):
        return spark.createDataFrame([], cols)
    # Only a line feed ends a record; other line breaks may stand inside its texts.
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").text(path, lineSep="\n")
    landed = parse_records(lines.select(F.col("value").alias("record"), F.col("_metadata.file_path").alias("_path"))).filter("is_object")
    return landed.select(
        F.regexp_extract("_path", r"/product=([^/]+)/", 1).alias("product"),
        F.regexp_extract("_path", r"/run_id=([^/]+)/", 1).alias("run_id"),
        *[field(k).alias(k) for k in ("produto", "regiao", "data_referencia")],
        json_number(F.col("v"), "$.preco").alias("preco"),
        field("unidade").alias("unidade"), field("data_coleta").alias("data_coleta"))
