"""Run staff SQL scripts against the staging and production tables."""

from collections.abc import Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession


def build_views(
    staged: DataFrame, rides: DataFrame, riders: DataFrame
) -> dict[str, DataFrame]:
    """Map the view names used in staff scripts to their DataFrames."""
    return {
        "staging_logs": staged,
        "production_rides": rides,
        "production_users": riders,
    }


def run_script(
    spark: SparkSession,
    script: str,
    parameters: Mapping[str, object] | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run semicolon-separated SQL statements and return the last result as a lazy DataFrame.

    Earlier statements are fully executed to surface their errors; nothing runs if any has a syntax error.
    `:name` markers are bound to `parameters`, never interpolated. `views` are first registered as temp views.
    """
    statements = split_statements(spark, script)
    if not statements:
        raise ValueError("The script holds no statement.")
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    for statement in statements[:-1]:
        spark.sql(statement, dict(parameters or {})).write.format("noop").mode(
            "append"
        ).save()
    return spark.sql(statements[-1], dict(parameters or {}))


def split_statements(spark: SparkSession, script: str) -> list[str]:
    """Split a script on semicolons, using Spark's parser to keep string literals, comments and blocks intact."""
    parse_plan = spark._jsparkSession.sessionState().sqlParser().parsePlan

    def is_valid_sql(sql: str) -> bool:
        try:
            parse_plan(sql)
        except ParseException:
            return False
        return True

    statements, pending = [], ""
    for fragment in f"{script}\n".split(";"):
        sql, pending = pending + fragment, ""
        is_blank = is_valid_sql(f"SELECT 1 {sql}") and is_valid_sql(f"{sql}\nSELECT 1")
        candidate = f"SELECT 1 {sql}" if is_blank else sql
        # If the SQL still parses with invalid syntax after the semicolon, the semicolon is inside a comment.
        if not is_valid_sql(candidate) or is_valid_sql(f"{candidate};)"):
            pending = f"{sql};"
        elif not is_blank:
            statements.append(sql)
    if pending:
        parse_plan(pending)
        statements.append(pending)
    return statements
