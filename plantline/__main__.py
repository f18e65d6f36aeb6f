"""Command line: run the daily chain or one of its stages.

    python -m plantline daily --seed /data/plant --warehouse /warehouse/plant \\
        --drop /drop/plant --as-of "2026-09-01 00:00:00"

On a cluster, submit ``plantline/__main__.py`` with ``spark-submit --py-files``
carrying the package.

Stages: ``ingest`` (load new workbooks), ``quality`` (check and route all
bronze rows), ``gold`` (rebuild or incrementally refresh the star schema),
``daily`` (the three in order).  Each prints the resulting row counts.
"""

from __future__ import annotations

import argparse

from plantline.config import RunConfig
from plantline.plans import gold_refresh
from plantline.plans.daily import run_daily, table_counts
from plantline.plans.ingest_jobs import load
from plantline.plans.models import GoldModels
from plantline.plans.quality_run import run_quality
from plantline.session import build_session
from plantline.sinks.bronze import BronzeCatalog
from plantline.sinks.store import Store
from plantline.sources.workbook import read_workbooks


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plantline", description=__doc__.splitlines()[0])
    parser.add_argument("stage", choices=["ingest", "quality", "gold", "daily"])
    parser.add_argument("--seed", help="folder of already loaded tables (<table>.parquet)")
    parser.add_argument("--warehouse", required=True, help="folder the jobs write to")
    parser.add_argument("--drop", help="drop folder of workbooks (ingest, daily)")
    parser.add_argument("--run-id", default=RunConfig().run_id)
    parser.add_argument("--as-of", default=RunConfig().as_of)
    parser.add_argument("--incremental", action="store_true", help="refresh facts from their high-water marks")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    cfg = RunConfig(run_id=args.run_id, as_of=args.as_of)
    catalog = BronzeCatalog(spark, Store(spark, args.warehouse), seed_root=args.seed)

    if args.stage in ("ingest", "daily") and not args.drop:
        parser.error("--drop is required for this stage")
    if args.stage == "daily":
        run_daily(spark, catalog, read_workbooks(spark, args.drop), cfg, args.incremental).show(100, False)
        return
    if args.stage == "ingest":
        load(catalog, read_workbooks(spark, args.drop), cfg).summary.show(1000, False)
    elif args.stage == "quality":
        run_quality(catalog.store, catalog.tables(), cfg).stats.show(100, False)
    else:
        models = GoldModels(catalog.tables(), cfg)
        build = (gold_refresh.build_incremental if args.incremental else gold_refresh.build_full)(catalog.store, models)
        gold_refresh.model_rows(build).show(100, False)
    table_counts(spark, catalog).show(100, False)


if __name__ == "__main__":
    main()
