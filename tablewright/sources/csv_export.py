"""Export tables as portable CSV files, rejecting rows that the target encoding cannot represent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, decode, encode, when

from tablewright.functions.columns import col, cols
from tablewright.operators.constraints import REASON_COLUMN, ValidationResult
from tablewright.schema import TableSchema
from tablewright.sources.csv_lines import (
    DEFAULT_ENCODING,
    any_charset,
    is_undecodable,
    get_jvm_charset,
)

_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def split_by_encodability(
    df: DataFrame, encoding: str = DEFAULT_ENCODING
) -> ValidationResult:
    """Accept the rows whose string values all round-trip through ``encoding`` unchanged, and reject the rest."""
    charset = get_jvm_charset(encoding)

    def build_rejection_reason(name: str) -> Column:
        is_lossy = decode(encode(col(name), charset), charset) != col(name)
        return when(
            is_lossy | is_undecodable(col(name), charset),
            f"{name}: not_in_{encoding.lower()}",
        )

    reason = concat_ws(
        "; ",
        *(
            build_rejection_reason(name)
            for name, dtype in df.dtypes
            if dtype == "string"
        ),
    )
    with any_charset(df.sparkSession):
        validated_df = df.withColumn("_reason", reason)
    return ValidationResult(
        accepted=validated_df.where("_reason = ''").select(cols(df.columns)),
        rejected=validated_df.where("_reason <> ''").withColumnRenamed(
            "_reason", REASON_COLUMN
        ),
    )


def write_csv(
    df: DataFrame,
    output_dir: str,
    schema: TableSchema,
    *,
    encoding: str = DEFAULT_ENCODING,
) -> DataFrame:
    """Write the schema's columns to a new directory, one CSV file with a header per task, and return the rejected rows.

    Fields containing a comma, quote or line break are quoted, with embedded quotes doubled. Nulls are written as
    empty fields (``NA`` in single-column tables). Rows with unencodable characters are rejected with a ``reason``.
    """
    accepted, rejected = split_by_encodability(df.select(cols(schema.names)), encoding)
    # Readers skip blank lines, so a single-column table needs a non-empty null marker.
    null_value = "NA" if len(schema.fields) == 1 else ""
    with any_charset(df.sparkSession):
        output_df = accepted.toDF(*schema.titles)
        output_df.write.csv(
            output_dir,
            header=True,
            encoding=get_jvm_charset(encoding),
            nullValue=null_value,
            **_CSV_WRITE_OPTIONS,
        )
    return rejected
