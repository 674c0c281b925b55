"""Quality rules that nearly all rows of a table already keep, as a first draft for its stored rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.normalize import strip_ws
from tidewater.functions.text import WHITESPACE_CLASS

MOST_KNOWN = 100
KNOWN_SHARE = 1_000  # a known value makes up at least one row in so many


def _literal(text: Column) -> Column:
    """A text as it is written in SQL."""
    return F.concat(F.lit("'"), F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'")), F.lit("'"))


def _usual_size(df: DataFrame, name: str, size: str) -> DataFrame:
    """The length that most values of a column have, the smallest of equally frequent ones."""
    lengths = df.select(F.expr(size).alias("length")).where("length IS NOT NULL").groupBy("length").agg(F.count("*").alias("n"))
    best = lengths.agg(F.max(F.struct("n", (-F.col("length")).alias("less"))).alias("best"))
    rule = F.concat(F.lit(f"{size} = "), (-F.col("best.less")).cast("string"))
    return best.select(F.lit(f"{name}_size").alias("name"), rule.alias("constraint"), F.col("best.n").alias("passed"))


def _known_values(df: DataFrame, name: str, quoted: str, rows: int) -> DataFrame:
    """The frequent values of a text column.  Fewer than ``KNOWN_SHARE`` values can be frequent, however many there are."""
    values = df.select(F.lower(strip_ws(F.col(quoted))).alias("value")).where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("n"))
    known = values.where(F.col("n") * KNOWN_SHARE >= rows).agg(F.array_sort(F.collect_list("value")).alias("known"), F.sum("n").alias("passed"))
    trimmed = f"lower(regexp_replace({quoted}, R'^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', ''))"
    rule = F.concat(F.lit(f"{trimmed} IN ("), F.array_join(F.transform("known", _literal), ", "), F.lit(")"))
    return known.where(F.size("known").between(1, MOST_KNOWN)).select(F.lit(f"{name}_known").alias("name"), rule.alias("constraint"), "passed")


def suggest_rules(df: DataFrame, tag: str, share: float = 0.95) -> DataFrame:
    """Rules that at least ``share`` of all rows keep, with the rows that keep and break each.

    A column can be filled, have its usual length (text and arrays), or hold one of its frequent values (text,
    without regard to case and outer white space).  A table without rows gives no rules."""
    quoted = {f.name: "`" + f.name.replace("`", "``") + "`" for f in df.schema.fields}
    counts = df.agg(F.count("*"), *[F.count(F.col(q)) for q in quoted.values()]).first()
    rows = counts[0]
    filled = [(f"{name}_filled", f"{q} IS NOT NULL", n) for (name, q), n in zip(quoted.items(), counts[1:], strict=True)]
    found = [df.sparkSession.createDataFrame(filled, "name string, constraint string, passed long")]
    for field in df.schema.fields:
        q = quoted[field.name]
        if isinstance(field.dataType, T.StringType):
            found += [_usual_size(df, field.name, f"char_length({q})"), _known_values(df, field.name, q, rows)]
        elif isinstance(field.dataType, T.ArrayType):
            found.append(_usual_size(df, field.name, f"array_size({q})"))
    kept = reduce(DataFrame.unionByName, found).where(F.col("passed") / F.lit(max(rows, 1)) >= share) if rows else found[0].limit(0)
    return kept.select(F.lit(tag).alias("tag"), "name", "constraint", "passed", (F.lit(rows) - F.col("passed")).alias("failed"))
