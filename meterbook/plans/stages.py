"""Multi-stage jobs that run sequentially and resume after an interruption."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from meterbook.functions.periods import utc
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

Stage = tuple[Callable[[Tables, Store, datetime], object], datetime]


def run_stages(
    tables: Tables,
    store: Store,
    run_name: str,
    stages: Mapping[str, Stage],
    shared_outputs: Sequence[Output],
) -> dict[str, datetime]:
    """Run each stage's job with its run time, passing the updated ``shared_outputs`` tables to the next stage.

    Each stage commits its outputs atomically with a completion marker, so a restart with the same ``run_name``
    skips completed stages. Returns the run time used by each stage.
    """
    for stage_name, (job, run_at) in stages.items():
        with store.transaction():
            completed_stages = store.note(run_name) or {}
            if stage_name not in completed_stages:
                job(tables, store, run_at)
                store.set_note(
                    run_name, {**completed_stages, stage_name: utc(run_at).isoformat()}
                )
        tables = tables.replace(
            **{table.name: store.read(table) for table in shared_outputs}
        )
    return {
        stage_name: utc(run_at) for stage_name, run_at in store.note(run_name).items()
    }
