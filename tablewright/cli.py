"""Run a job from the command line and write its outputs to the warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from tablewright.plans import (
    air,
    brokers,
    colleges,
    database,
    deliveries,
    enrolment,
    firm_exchange,
    firm_register,
    firms,
    flowers,
    ports,
    springs,
    universities,
    untyped,
)
from tablewright.plans.footfall import association, outliers, reduction
from tablewright.plans.job import JobResult
from tablewright.session import METASTORE, build_session
from tablewright.sources.jdbc import Database
from tablewright.sources.warehouse import Warehouse

JOBS: Mapping[str, Callable[..., JobResult]] = {
    "spring_missing_values": springs.run_spring_missing_values,
    "csv_mean_fill": untyped.run_csv_mean_fill,
    "port_reload": deliveries.run_port_reload,
    "port_smoothing": ports.run_port_smoothing,
    "port_normalization": ports.run_port_normalization,
    "footfall_correlation": association.run_footfall_correlation,
    "footfall_sampling": reduction.run_footfall_sampling,
    "footfall_outlier_cleaning": outliers.run_footfall_outlier_cleaning,
    "firm_independence": firms.run_firm_independence,
    "firm_csv_exchange": firm_exchange.run_firm_csv_exchange,
    "firm_register": firm_register.run_firm_register,
    "university_cube": universities.run_university_cube,
    "university_export": database.run_university_export,
    "flower_tree": flowers.run_flower_tree,
    "flower_depth_selection": flowers.run_flower_depth_selection,
    "attribute_selection": flowers.run_attribute_selection,
    "air_wavelet": air.run_air_wavelet,
    "air_wavelet_reduction": air.run_air_wavelet_reduction,
    "broker_pca": brokers.run_broker_pca,
    "entropy_discretization": enrolment.run_entropy_discretization,
    "chimerge_discretization": enrolment.run_chimerge_discretization,
    "natural_discretization": enrolment.run_natural_discretization,
    "enrolment_discretization": enrolment.run_enrolment_discretization,
    "college_screening": colleges.run_college_screening,
    "employment_model": colleges.run_employment_model,
}


def get_job_options(name: str) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults."""
    parameters = inspect.signature(JOBS[name]).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def run_job(
    spark: SparkSession, name: str, path: str, warehouse: Warehouse, **options: object
) -> JobResult:
    """Run a job by name, passing the warehouse or the session's database if its signature accepts them."""
    parameters = inspect.signature(JOBS[name]).parameters
    if "warehouse" in parameters:
        options["warehouse"] = warehouse
    if "database" in parameters:
        options["database"] = Database.from_session(spark)
    return JOBS[name](spark, path, **options)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one flag per job option."""
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "input", help="a Parquet table, a CP949 CSV file or a folder of such files"
        )
        command.add_argument(
            "warehouse", help="the folder that receives the job's tables"
        )
        command.add_argument(
            "--catalog-database",
            help="keep the tables and views in this database of the metastore",
        )
        for option, default in get_job_options(name).items():
            arg_type = str if isinstance(default, str) else json.loads
            flag = "--" + option.replace("_", "-")
            command.add_argument(
                flag,
                type=arg_type,
                default=default,
                help=f"default: {json.dumps(default)}",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, store its outputs and print its report."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        settings=METASTORE if args.catalog_database else None
    )
    warehouse = Warehouse(spark, args.warehouse, args.catalog_database)
    options = {option: getattr(args, option) for option in get_job_options(args.job)}
    result = run_job(spark, args.job, args.input, warehouse, **options)
    for table in result.store(warehouse, args.job):
        print(f"stored {table}")
        for stale_dir in warehouse.superseded(table):
            print(f"no longer needed: {stale_dir}")
    if result.bad_lines is not None:
        print(f"{result.bad_lines.count()} lines could not be read")
    for line in result.report():
        print(line)
