"""End-to-end tests that run the CLI commands in typical workflow order. The people in the exports are fictitious."""

import json

import pytest

from changelake.cli import main
from changelake.entities import CUSTOMER, TOPIC_PREFIX
from changelake.jobs import all_jobs
from changelake.operators.layers import DIM_CUSTOMER, FACT_SALES
from changelake.settings import SOURCE_PREFIX
from changelake.streaming.upsert import LiveTable
from tests.support import assert_same_rows, collect_rows, spark_settings

EXPORT = {
    "customer.csv": "CustomerID,FirstName,LastName,EmailAddress\n1,Ada,Lo,a@x.test\n2,Bo,Li,b@x.test\n",
    "product.csv": 'ProductID,ProductName,Category,ListPrice\n5,"Kite, red",Kites,2.5\n',
    "salesorder.csv": (
        "SalesOrderID,OrderDate,CustomerID,LineItem,ProductID,OrderQty,LineItemTotal\n9,2024-03-04,1,1,5,2,4.5\n"
    ),
}


def run(*args):
    main([str(arg) for arg in args])


def write_export(folder, **overrides):
    folder.mkdir()
    for name, text in EXPORT.items():
        (folder / name).write_text(overrides.get(name.removesuffix(".csv"), text))
    return folder


@pytest.mark.usefixtures("spark")
def test_deploy_loads_exports_into_gold(tmp_path, lake):
    run(
        "deploy",
        write_export(tmp_path / "export"),
        "--database",
        tmp_path / "database",
        "--lake",
        lake.root,
    )

    assert collect_rows(lake.snapshot().read(FACT_SALES)) == [
        (9, 1, 5, 2, "2024-03-04")
    ]


def test_deploy_supports_arbitrary_tables_and_preserves_large_id_precision(
    spark, tmp_path, lake
):
    export = write_export(
        tmp_path / "export", customer="CustomerID\n9007199254740993\n2.0\n"
    )
    (export / "Store List.csv").write_text("Store-No,op\n1,open\n")
    options = ("--all-tables", "--topic-prefix", "shop")

    with spark_settings(spark, {SOURCE_PREFIX: TOPIC_PREFIX}):
        run(
            "deploy",
            export,
            "--database",
            tmp_path / "database",
            "--lake",
            lake.root,
            *options,
        )

    [store] = lake.records().where("topic = 'shop.public.store_list'").collect()
    assert json.loads(store.record_value)["after"] == {"store_no": 1, "op": "open"}
    assert_same_rows(
        lake.snapshot().read(DIM_CUSTOMER).select("customerid"),
        [(9007199254740993,), (2,)],
    )


@pytest.mark.parametrize(
    ("options", "data_type"), [([], "bigint"), (["--declared-types"], "int")]
)
def test_load_csv_uses_inferred_or_declared_types(spark, tmp_path, options, data_type):
    export = write_export(tmp_path / "export")
    database = tmp_path / "database"

    run(
        "load-csv",
        export,
        "--database",
        database,
        "--rejects",
        tmp_path / "rejects",
        *options,
    )

    assert (
        dict(spark.read.parquet(str(database / "salesorder")).dtypes)["orderqty"]
        == data_type
    )


@pytest.mark.parametrize("catch_up", ["publish", "correct"])
def test_lake_stays_in_sync_across_two_exports_and_all_maintenance_commands(
    spark, tmp_path, lake, catch_up
):
    old, new, messages = (tmp_path / name for name in ("old", "new", "messages"))
    updated_customers = (
        "CustomerID,FirstName,LastName,EmailAddress\n1,Ada,Li,a@x.test\n"
    )
    for database, overrides in ((old, {}), (new, {"customer": updated_customers})):
        export = write_export(database.with_suffix(".export"), **overrides)
        run(
            "load-csv",
            export,
            "--database",
            database,
            "--rejects",
            tmp_path / "rejects",
        )
    stream_args = (
        "stream",
        "medallion",
        "--source",
        messages,
        "--lake",
        lake.root,
        "--once",
    )
    baseline_args = ("--since", old) if catch_up == "publish" else ("--lake", lake.root)

    run("publish", "--database", old, "--target", messages, "--at", "2024-04-01")
    run(*stream_args)
    run("compact", "--lake", lake.root)
    run(
        catch_up,
        *baseline_args,
        "--database",
        new,
        "--target",
        messages,
        "--at",
        "2024-05-01",
    )
    run(*stream_args)
    for command in (
        ["restore-gaps"],
        ["purge"],
        ["retain", "--cutoff", "2024-06-01"],
        ["replay"],
    ):
        run(*command, "--lake", lake.root)
    run("backfill", "product", "--lake", lake.root)
    run(
        "run",
        "customer_value",
        "--data",
        lake.root,
        "--set",
        "today=2024-03-14",
        "--output",
        tmp_path / "report",
    )

    assert collect_rows(lake.snapshot().read(DIM_CUSTOMER)) == [
        (1, "Ada", "Li", "a@x.test")
    ]
    assert collect_rows(
        lake.table("gold/current_product").read().select("product_name", "price")
    ) == [("Kite, red", 2.5)]
    report = spark.read.parquet(str(tmp_path / "report"))
    assert_same_rows(
        report.select("customer_id", "revenue", "recency_days"), [(1, 4.5, 10)]
    )


def test_custom_topic_prefix_loads_into_gold_and_undeclared_table_into_bronze(
    spark, tmp_path, lake
):
    old = tmp_path / "old"
    new = tmp_path / "new"
    messages = tmp_path / "messages"
    options = ("--topic-prefix", "shop")
    for database, city in ((old, "Oslo"), (new, "Bergen")):
        spark.sql("select 1L as customerid").write.parquet(str(database / "customer"))
        spark.sql(f"select 1 as storeid, '{city}' as city").write.parquet(
            str(database / "store")
        )

    with spark_settings(spark, {SOURCE_PREFIX: TOPIC_PREFIX}):
        run("publish", "--database", old, "--target", messages, *options)
        run(
            "publish", "--database", new, "--since", old, "--target", messages, *options
        )
        for stream in ("medallion", "live-customers"):
            run(
                "stream",
                stream,
                "--source",
                messages,
                "--lake",
                lake.root,
                "--once",
                *options,
            )
        run(
            "run",
            "current_customers",
            "--data",
            lake.root,
            "--output",
            tmp_path / "report",
            *options,
        )

    stores = (
        lake.records()
        .where("topic = 'shop.public.store'")
        .orderBy("record_offset")
        .collect()
    )
    assert sorted(json.loads(row.record_value)["op"] for row in stores) == [
        "c",
        "d",
        "r",
    ]
    assert collect_rows(lake.snapshot().read(DIM_CUSTOMER)) == [(1, None, None, None)]
    assert (
        LiveTable(lake, CUSTOMER).read().count()
        == spark.read.parquet(str(tmp_path / "report")).count()
        == 1
    )


@pytest.mark.usefixtures("spark")
def test_maintenance_rejects_directory_without_bronze(tmp_path):
    with pytest.raises(FileNotFoundError):
        run("replay", "--lake", tmp_path)

    assert not any(tmp_path.iterdir())


def test_list_describes_every_job(capsys):
    run("list")

    descriptions = dict(
        row.split(maxsplit=1) for row in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()


def test_unknown_parameter_error_lists_valid_parameters(capsys):
    with pytest.raises(SystemExit):
        run(
            "run", "order_lines_as_of", "--data", "anywhere", "--set", "when=2024-01-01"
        )

    assert "it takes ['moment']" in capsys.readouterr().err
