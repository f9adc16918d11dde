import json

import pytest

from meterbook import cli
from meterbook.plans.invoicing import ITEMS
from meterbook.streaming.events import SERVICE_STATUS
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, books, store, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    return lambda *args: cli.main(
        [*args, "--tables", books.tables().folder, "--store", store.root]
    )


@pytest.mark.parametrize("job", cli.COMMANDS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0 and "--store" in capsys.readouterr().out


def test_batch_job_applies_cli_options(run, books, store, tmp_path):
    books.account(1)
    books.reply(1, {"user_stat": {"total_cost": 3}})
    labels_path = tmp_path / "labels.json"
    labels_path.write_text(json.dumps({"total_cost": "Sum"}))
    run(
        "invoice-month",
        "--run-at",
        "2024-02-01T03:00+02:00",
        "--client-id",
        "1",
        "--labels",
        str(labels_path),
    )
    assert collect_sorted_rows(
        store.read(ITEMS), "amount", "right(description, 6)"
    ) == [(3, "Sum: 3")]


def test_report_is_written_to_store(run, books, store):
    books.invoice(1, "Unpaid", due_date="2024-01-10", total=8)
    run("aged-debts", "--as-of", "2024-01-17")
    assert collect_sorted_rows(
        store.read("report_aged_debts"), "days_0_6", "days_7_13"
    ) == [(0, 8)]


def test_streaming_job_processes_available_data_and_exits(run, books, store):
    books.event("suspend", service_id=1)
    run("track-service-status")
    assert collect_sorted_rows(store.read(SERVICE_STATUS), "service_id", "status") == [
        (1, "Suspended")
    ]


def test_rejects_missing_required_option(run, capsys):
    with pytest.raises(SystemExit):
        run("backfill-ledger", "--since", "2024-01-01 00:00")
    assert "--till" in capsys.readouterr().err
