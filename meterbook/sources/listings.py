"""Reader for the paginated JSON object listings that cloud servers export, one numbered page per line."""

from pyspark.sql import DataFrame, SparkSession

PAGE_SCHEMA = """
    server_id BIGINT, kind STRING, page BIGINT,
    objects ARRAY<STRUCT<object_id: BIGINT, parent_id: BIGINT, label: STRING, locale_code: STRING>>"""


def read_listing_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages under ``path``. A corrupt page fails the job, as skipping it would shift all later positions."""
    return spark.read.schema(PAGE_SCHEMA).option("mode", "FAILFAST").json(str(path))
