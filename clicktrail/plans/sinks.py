"""Writing a result to a folder so that reading it back gives the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.runtime import checkpoint_root

FORMATS = ("parquet", "csv", "json")

# CSV written and read with the same options, so text survives byte for byte:
# no trimming, quotes doubled, line breaks inside values allowed, and NULL
# written as the marker `\N` so that it reads back apart from empty text.  Text
# that starts with a backslash gets another one, so none equals the marker.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "nullValue": "\\N",
}


def _options(fmt: str) -> dict[str, str]:
    return dict(_CSV_OPTIONS) if fmt == "csv" else {}


def _marked(df: DataFrame) -> DataFrame:
    return df.withColumns({
        name: F.when(F.col(name).startswith("\\"), F.concat(F.lit("\\"), name)).otherwise(F.col(name))
        for name, kind in df.dtypes if kind == "string"})


def _unmarked(df: DataFrame) -> DataFrame:
    return df.withColumns({
        name: F.when(F.col(name).startswith("\\"), F.substr(F.col(name), F.lit(2))).otherwise(F.col(name))
        for name, kind in df.dtypes if kind == "string"})


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes `df` to `path`, replacing what the folder held before."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    df = _marked(df) if fmt == "csv" else df
    df.write.mode("overwrite").format(fmt).options(**_options(fmt)).save(path)


def read_result(df_schema_source: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads a written result back with the schema of the frame that wrote it."""
    reader = df_schema_source.sparkSession.read.format(fmt).options(**_options(fmt))
    if fmt != "parquet":
        reader = reader.schema(df_schema_source.schema)
    rows = reader.load(path).select(*df_schema_source.columns)
    return _unmarked(rows) if fmt == "csv" else rows


def write_report(df: DataFrame, path: str, fmt: str = "parquet", verify: bool = True) -> DataFrame:
    """Writes a report and returns it read back from the folder.

    With `verify`, the read-back rows are compared with the result as
    multisets (both differences must be empty) and a mismatch raises.  The
    result is checkpointed to the shared folder first, so the analysis behind
    it runs once for the write and the comparison.
    """
    if verify:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint()
    write_result(df, path, fmt)
    back = read_result(df, path, fmt)
    if verify:
        missing = df.exceptAll(back).limit(1).count()
        extra = back.exceptAll(df).limit(1).count()
        if missing or extra:
            raise RuntimeError(f"report at {path} ({fmt}) does not read back as written")
    return back
