"""Command line: ``python -m tessera <job> <tables folder> <output folder>``.

Under ``spark-submit`` the job runs on the submitted cluster session (with the
job settings applied and ``spark.checkpoint.dir`` as the cluster names it);
``--local`` runs it on a local session of this machine instead.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tessera.plans.reports import JOBS, write_reports
from tessera.session import JOB_SETTINGS, local_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="tessera", description="Run a job and write its results as Parquet.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="folder to write the results into (results must not exist yet)")
    parser.add_argument("--local", action="store_true", help="run on a local session using this machine's cores")
    args = parser.parse_args()
    if args.local:
        spark = local_session()
    else:
        spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
        for key, value in JOB_SETTINGS.items():
            spark.conf.set(key, value)
    for name, path in write_reports(spark, args.job, args.tables, args.out).items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
