"""Command line: ``python -m salesmart <command> ...`` (or through spark-submit).

Commands:

- ``refresh LANDING WAREHOUSE``: bring the warehouse up to date with new files.
- ``rebuild LANDING WAREHOUSE``: rebuild every table from all files.
- ``counts WAREHOUSE``: row count of every stored table.
- ``report NAME WAREHOUSE``: run a report on the stored tables and show it
  (``top_categories``, ``revenue_by_state``, ``monthly_revenue``,
  ``orders_by_status``).
"""

from __future__ import annotations

import argparse

from salesmart import warehouse
from salesmart.jobs.warehouse_reports import REPORTS
from salesmart.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh", "rebuild"):
        p = sub.add_parser(name)
        p.add_argument("landing")
        p.add_argument("warehouse")
        p.add_argument("--null-value", default="", help="text that stands for NULL in the files")
    p = sub.add_parser("counts")
    p.add_argument("warehouse")
    p = sub.add_parser("report")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("warehouse")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        warehouse.refresh(spark, args.landing, args.warehouse, null_value=args.null_value).show()
    elif args.command == "rebuild":
        warehouse.full_rebuild(spark, args.landing, args.warehouse,
                               null_value=args.null_value).show()
    elif args.command == "counts":
        warehouse.table_counts(spark, args.warehouse).show()
    else:
        REPORTS[args.name](spark, args.warehouse).show(truncate=False)


if __name__ == "__main__":
    main()
