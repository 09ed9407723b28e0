"""Reader for the category map, which its owning team maintains as a table or a JSON file."""

from pyspark.sql import DataFrame, SparkSession

from lanelog.schemas import CATEGORY_ENTRY


def read_category_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries from a Parquet table or a `.json` file `{"<type>": "<category>", ...}`.

    JSON entries are numbered in file order, including duplicate keys.
    """
    if not path.endswith(".json"):
        return spark.read.schema(CATEGORY_ENTRY).parquet(path)
    entries = "from_json(value, 'map<string, string>', map('mode', 'FAILFAST'))"
    return (
        spark.read.text(path, wholetext=True)
        .selectExpr(f"posexplode({entries}) AS (position, event_type, event_category)")
        .selectExpr("bigint(position + 1) AS entry_no", "event_type", "event_category")
    )
