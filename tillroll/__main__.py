"""Command-line interface: `python -m tillroll refresh | kpi | preview`."""

import argparse
from collections.abc import Sequence

from tillroll.plans.gold import KPIS, compute_kpi
from tillroll.plans.refresh import STAGES, Refresh
from tillroll.plans.warehouse import FEEDS, Warehouse
from tillroll.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(
        Warehouse.open(build_session(), arguments.warehouse, arguments.database),
        arguments,
    )


def _run_refresh(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    refresh = Refresh(
        warehouse,
        arguments.sources,
        arguments.rules,
        landing=arguments.landing,
        source_names=arguments.source_names,
        run_id=arguments.run_id,
        extras=arguments.extras,
        strict_dates=arguments.strict_dates,
        free_form_dates=arguments.free_form_dates,
    )
    print(f"Run {refresh.run_id}; pass it as --run-id to resume.", flush=True)
    print("Stages run:", ", ".join(refresh.run(arguments.stop_after)) or "none")


def _run_kpi(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    kpi_df = compute_kpi(warehouse.snapshot.read(), arguments.name)
    if arguments.csv:
        kpi_df.write.csv(arguments.csv, header=True)
    else:
        kpi_df.orderBy(*KPIS[arguments.name]).show(arguments.rows, truncate=False)


def _run_preview(warehouse: Warehouse, arguments: argparse.Namespace) -> None:
    tables = Refresh(
        warehouse, arguments.sources, source_names=arguments.source_names
    ).tables()
    tables[arguments.table].read().show(arguments.rows)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder or URI that holds the tables"
    )
    warehouse_parser.add_argument(
        "--database", default="retail", help="the catalog database that names them"
    )
    sources_parser = argparse.ArgumentParser(add_help=False)
    sources_parser.add_argument(
        "--sources", help="a JSON source config (default: the shipped one)"
    )
    sources_parser.add_argument(
        "--source-names",
        nargs=3,
        default=FEEDS,
        metavar=tuple(map(str.upper, FEEDS)),
        help="the sources to use",
    )

    parser = argparse.ArgumentParser(
        prog="tillroll", description="From landed files to profit KPIs."
    )
    subparsers = parser.add_subparsers(required=True)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[warehouse_parser, sources_parser],
        help="build bronze, silver and gold",
    )
    refresh_parser.add_argument(
        "--landing", help="the folder that relative source paths lie under"
    )
    refresh_parser.add_argument(
        "--rules", help="a JSON rule file (default: the shipped one)"
    )
    refresh_parser.add_argument(
        "--run-id", help="resume this run, skipping its finished stages"
    )
    refresh_parser.add_argument(
        "--stop-after", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    refresh_parser.add_argument(
        "--extras",
        choices=("keep", "null", "drop"),
        default="keep",
        help="for unexpected columns",
    )
    refresh_parser.add_argument(
        "--strict-dates", action="store_true", help="fail on an unreadable order date"
    )
    refresh_parser.add_argument(
        "--free-form-dates",
        action="store_true",
        help="also read hand-typed order dates",
    )
    refresh_parser.set_defaults(command=_run_refresh)

    kpi_parser = subparsers.add_parser(
        "kpi", parents=[warehouse_parser], help="report profit from the sales snapshot"
    )
    kpi_parser.add_argument("name", choices=KPIS)
    kpi_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    kpi_parser.add_argument("--csv", help="write all rows to this new folder instead")
    kpi_parser.set_defaults(command=_run_kpi)

    preview_parser = subparsers.add_parser(
        "preview",
        parents=[warehouse_parser, sources_parser],
        help="print a few rows of a table",
    )
    preview_parser.add_argument("table", choices=STAGES)
    preview_parser.add_argument(
        "--rows", type=int, default=5, help="how many rows to print"
    )
    preview_parser.set_defaults(command=_run_preview)
    return parser


if __name__ == "__main__":
    main()
