from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from meterbook import Tables
from meterbook.plans.outputs import SERVICES
from meterbook.session import run_concurrently
from meterbook.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from meterbook.sources.tables import SchemaError
from tests.support import collect_sorted_rows, write_tables


def test_missing_column_is_reported_by_name(spark, awkward, tmp_path):
    awkward.services.drop("status").write.parquet(str(tmp_path / "services.parquet"))
    with pytest.raises(SchemaError, match="'services' lacks the column.* status"):
        Tables(spark, str(tmp_path)).services.count()
    with pytest.raises(SchemaError, match="rate"):
        awkward.replace(billing_clients=awkward.billing_clients.drop("rate"))


def test_missing_table_is_reported_by_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'services' is not at"):
        Tables(spark, str(tmp_path)).services.count()


def test_reloaded_tables_read_new_export(spark, tmp_path):
    tables = write_tables(spark, tmp_path)
    assert tables.services.isEmpty()
    write_tables(spark, tmp_path, services=[{"service_id": 1}])
    assert tables.reloaded().services.count() == 1


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_other_file_formats_round_trip(spark, awkward, tmp_path, file_format):
    writer = awkward.invoices.write.format(file_format)
    writer.options(header=True, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    writer.save(str(tmp_path / f"invoices.{file_format}"))
    assert collect_sorted_rows(
        Tables(spark, str(tmp_path), file_format).invoices
    ) == collect_sorted_rows(awkward.invoices)


def test_input_dataframe_is_conformed_to_declared_schema(spark, awkward):
    rules_df = awkward.tax_rules
    input_df = rules_df.withColumn("rule_id", col("rule_id").cast("int")).withColumn(
        "note", lit("extra")
    )
    assert Tables(spark, tax_rules=input_df).tax_rules.dtypes == rules_df.dtypes


def test_updated_from_overrides_source_tables_with_stored_outputs(awkward, store):
    store.replace(SERVICES, awkward.services.where("service_id = 1"))
    updated_tables = awkward.updated_from(store)
    assert collect_sorted_rows(updated_tables.services, "service_id") == [(1,)]
    assert updated_tables.products.count() == awkward.products.count()


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    unscoped_folder = create_scratch_folder(spark)
    with scratch_scope():
        scoped_folders = run_concurrently(
            spark,
            lambda: create_scratch_folder(spark),
            lambda: create_scratch_folder(spark),
        )
    assert [
        Path(folder.removeprefix("file:")).exists()
        for folder in (unscoped_folder, *scoped_folders)
    ] == [True, False, False]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/c"}, sparkContext=spark_context
            )
        )
        == "hdfs:/c"
    )
