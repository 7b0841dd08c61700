"""Reading exported feature records whose fields changed over time back into one table.

Records are parsed as variants, so no schema has to be known.  The fields found in any record become
columns; names that differ only in case are one field.  Numbers become doubles, and a text field that
holds nothing but days becomes a date.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line, file, record`` per non-empty line of the JSON files under ``path``; ``record`` is NULL if it can't be parsed."""
    return (spark.read.option("recursiveFileLookup", True).text(path).where("trim(value) != ''")
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
                    F.try_parse_json("value").alias("record")))


def _value(names: list[str], kind: str) -> Column:
    """The field under the first of its spellings that a record has."""
    paths = [f'$["{n}"]' if "'" in n else f"$['{n}']" for n in names]
    return F.coalesce(*[F.try_variant_get("record", p, kind) for p in paths])


def as_table(lines: DataFrame) -> DataFrame:
    """One row per parsed record with every field found in any of them, in alphabetical order."""
    found = lines.where("record is not null").select(F.schema_of_variant_agg("record")).first()[0]
    if not found or not found.startswith("OBJECT"):
        raise ValueError(f"expected records with fields, found {found}")
    schema = lines.sparkSession.sql(f"SELECT CAST(NULL AS {found.replace('OBJECT<', 'STRUCT<')}) AS r").schema["r"].dataType
    spellings, kinds = defaultdict(list), defaultdict(set)
    for field in schema.fields:
        spellings[field.name.lower()].append(field.name)
        kinds[field.name.lower()].add("double" if isinstance(field.dataType, T.NumericType) else
                                      "boolean" if isinstance(field.dataType, T.BooleanType) else
                                      "void" if isinstance(field.dataType, T.NullType) else "string")
    kinds = {name: (k - {"void"}).pop() if len(k - {"void"}) == 1 else "string" for name, k in kinds.items()}
    rows = lines.where("record is not null").select(*[_value(spellings[n], kinds[n]).alias(n) for n in sorted(kinds)])
    texts = [n for n in sorted(kinds) if kinds[n] == "string"]
    if texts:
        day = lambda n: F.when(F.col(n).isNotNull(), F.col(n).rlike(r"^\d{4}-\d{2}-\d{2}$")
                               & F.try_to_date(F.col(n), "yyyy-MM-dd").isNotNull())
        only_days = rows.agg(*[F.bool_and(day(n)).alias(n) for n in texts]).first()
        rows = rows.withColumns({n: F.to_date(n) for n in texts if only_days[n]})
    return rows


def import_records(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Write the records under ``path`` to ``target/records`` and return them.

    Lines that can't be parsed go to ``target/unread`` with their file and the day in its path.
    """
    lines = read_lines(spark, path)
    as_table(lines).write.mode("overwrite").parquet(f"{target}/records")
    day = F.to_date(F.nullif(F.regexp_extract("file", r"(\d{4}-\d{2}-\d{2})[^/]*(/[^/]*)?$", 1), F.lit("")))
    lines.where("record is null").select("line", "file", day.alias("export_date")).write.mode("overwrite").parquet(f"{target}/unread")
    return spark.read.parquet(f"{target}/records")
