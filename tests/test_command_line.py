"""End-to-end CLI tests that run jobs from a config file and CSV inputs."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from retail_marts import catalog
from retail_marts.cli import STREAMS, main
from retail_marts.config import DEFAULT_CONFIG_PATH, load_settings
from retail_marts.sources.publications import read_publication
from retail_marts.sources.sinks import read_rejects
from tests.support import (
    ORDER_HEADER,
    SimulatedCrash,
    assert_rows_equal,
    rows,
    stop,
    write_tables,
)

CONFIG = """
raw_tables = "{root}/archive"
single_file_dimensions = true
customers = {{ path = "{root}/raw/customers.csv" }}
orders = {{ path = "{root}/raw/orders" }}
products = [
    {{ path = "{root}/raw/products.csv" }},
    {{ path = "{root}/raw/more.csv", options = {{ delimiter = ";" }} }},
]

[zones]
output = "{root}/output"
errors = "{root}/errors"
state = "{root}/state"
output_paths = {{ top_countries = "{root}/ranking" }}
"""
RAW_FILES = {
    "products.csv": "\ufeffStockCode,Description,UnitPrice\r\n10,KITE ,2.5\r\nPOST,POSTAGE,9\r\n",
    "more.csv": "UnitPrice;StockCode;Description;Shelf\n4;20;BOWL;top\n1;30;;low\n",
    "customers.csv": "CustomerID,Country\nann,Avalon\nbo,\n",
    "orders/first + 100%.csv": (
        f"{ORDER_HEADER}\n1,10,2,1/8/2024 10:00,ann\n1,POST,1,1/8/2024 10:00,ann\n"
        "2,20,3,1/8/2024 10:05,bo\n3,20,1,1/8/2024 10:10,ann\nC4,20,-1,1/8/2024 10:20,ann\n"
    ),
}
EXPECTED_REVENUE = [("Avalon", 5.0), (None, 12.0)]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner whose working directory has a raw zone and a config at the default path."""
    files = {f"raw/{name}": text for name, text in RAW_FILES.items()}
    arrival_time = datetime(2024, 1, 8, 10, 30, tzinfo=UTC).timestamp()
    for name, text in (
        files | {DEFAULT_CONFIG_PATH: CONFIG.format(root=tmp_path)}
    ).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, newline="")
        os.utime(tmp_path / name, (arrival_time, arrival_time))
    monkeypatch.chdir(tmp_path)
    return lambda *args: main(args)


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / "output" / name))


def test_refresh_is_idempotent_after_crash(spark, run, output, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("retail_marts.plans.fact_load.publish_all", stop)
        run()
    run()

    expected_products = [("10", "KITE", 2.5, {}), ("20", "BOWL", 4.0, {"Shelf": "top"})]
    assert_rows_equal(output("products"), expected_products)
    assert len(output("products").inputFiles()) == 1
    assert_rows_equal(
        read_rejects(spark, str(tmp_path / "errors/products")),
        [
            ("POST", "POSTAGE", "9", "{}", "stock_code"),
            ("30", None, "1", '{"Shelf":"low"}', "description"),
        ],
    )
    assert rows(spark.read.parquet(str(tmp_path / "ranking"))) == [("Avalon", 1)]
    assert_rows_equal(output("country_revenue"), EXPECTED_REVENUE)
    assert_rows_equal(output("price_volume"), [("10", 2.5, 2), ("20", 4.0, 3)])
    assert_rows_equal(
        output("monthly_top_prices"), [(2024, 1, "20", 4.0, rank) for rank in (1, 2, 3)]
    )


def test_extra_columns_can_be_published_as_top_level_columns(
    spark, run, output, tmp_path
):
    Path("wide.toml").write_text(
        "extra_dimension_columns = true" + CONFIG.format(root=tmp_path)
    )
    run("--config", "wide.toml", "load-dimensions")

    assert_rows_equal(
        output("products").select("stock_code", "Shelf"), [("10", None), ("20", "top")]
    )
    rejects_df = read_rejects(spark, str(tmp_path / "errors/products"))
    assert_rows_equal(
        rejects_df.select("stock_code", "Shelf"), [("POST", None), ("30", "low")]
    )


def test_fact_load_uses_new_price_only_after_it_is_published(run, output, tmp_path):
    run("load-dimensions")
    (tmp_path / "raw/products.csv").write_text(
        "StockCode,Description,UnitPrice\n10,KITE,3\n"
    )
    run("load-facts")
    assert_rows_equal(output("country_revenue"), EXPECTED_REVENUE)

    run("refresh")
    assert_rows_equal(output("country_revenue"), [("Avalon", 6.0), (None, 12.0)])


def test_report_failure_preserves_all_previous_reports(
    spark, run, output, tmp_path, monkeypatch
):
    run()
    (tmp_path / "raw/orders/second.csv").write_text(
        f"{ORDER_HEADER}\n5,10,9,1/9/2024 9:00,ann"
    )
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('broken for the test')) AS stock_code"
    )
    monkeypatch.setattr(
        "retail_marts.plans.fact_load.price_and_volume", lambda *_: failing_df
    )
    with pytest.raises(Exception, match="broken for the test"):
        run("load-facts")

    assert_rows_equal(output("country_revenue"), EXPECTED_REVENUE)
    assert output("price_volume").count() == 2


def test_fact_load_can_use_upserted_dimensions(run, output, tmp_path):
    write_tables(
        tmp_path / "archive",
        products_raw=[("10", "KITE", "2.5")],
        product_updates=[("10", "KITE", "7", date(2024, 2, 1))],
        customer_updates=[("ann", "Brill", date(2024, 2, 1))],
    )
    Path("daily.toml").write_text(
        "upserted_dimensions = true" + CONFIG.format(root=tmp_path)
    )
    run("run", "product_daily_upsert")
    run("run", "customer_daily_upsert")
    run("--config", "daily.toml", "load-facts")

    assert_rows_equal(output("country_revenue"), [("Brill", 14.0), (None, 0.0)])


def test_all_streams_run_from_config(spark, run, output, tmp_path, capsys):
    archive = Path(
        write_tables(tmp_path / "archive", customers_raw=[("ann", "Avalon")])
    )
    (archive / "customer_updates.parquet").unlink()
    (archive / "customer_updates.parquet").mkdir()
    run("load-dimensions")

    for name in STREAMS:
        run("stream", name)
        assert (tmp_path / "state" / name).is_dir()

    run("compact")
    run("unused", str(tmp_path / "output/order_table"))
    assert len(capsys.readouterr().out.splitlines()) == 1

    publication = read_publication(spark, str(tmp_path / "output/fact_reports"))
    assert_rows_equal(publication.reports["country_revenue"], EXPECTED_REVENUE)
    assert not (tmp_path / "output/country_revenue").exists()
    assert rows(output("order_lines").select("file_name").distinct()) == [
        ("first + 100%.csv",)
    ]
    assert rows(output("priced_order_lines").select("file_hour"))[0] == (
        datetime(2024, 1, 8, 11),
    )
    assert rows(output("quick_cancellations").select("cancel_invoice_no")) == [("C4",)]
    assert rows(output("current_top_countries")) == [("Avalon", 1)]


def test_analysis_accepts_date_arguments(run, output, tmp_path):
    line = ("1", "10", "2", "1/8/2024 10:00", "ann", datetime(2024, 1, 8, 11))
    write_tables(tmp_path / "archive", orders_raw=[line])
    run("run", "customer_rfm", "--date", "as_of=2024-01-10")

    assert rows(output("analyses/customer_rfm")) == [("ann", 2, 1, 0.0, 1, 1, 1)]


@pytest.mark.parametrize(
    ("arguments", "hint"),
    [
        (["--config", "missing.toml"], "missing.toml"),
        (["run", "customer_rfm", "--date", "cutoff=2024-01-10"], "are: as_of"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, arguments, hint):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert hint in capsys.readouterr().err


def test_list_command_describes_all_queries(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(catalog.QUERIES)


def test_example_config_loads():
    settings = load_settings(Path(__file__).parents[1] / DEFAULT_CONFIG_PATH)
    assert settings.zones.output_of("products") == "data/output/products"


@pytest.mark.parametrize(
    ("old", "new"), [("orders =", "order ="), ("single_file_dimensions", "single_file")]
)
def test_unknown_config_key_is_named_in_error(tmp_path, old, new):
    (tmp_path / "marts.toml").write_text(CONFIG.format(root="data").replace(old, new))
    with pytest.raises(ValueError, match=new.split()[0]):
        load_settings(tmp_path / "marts.toml")
