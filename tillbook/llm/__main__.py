"""Apply a corpus operator to a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tillbook.llm import jobs
from tillbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillbook.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit set"
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, function in inspect.getmembers(jobs, inspect.isfunction):
        parameters = inspect.signature(function).parameters
        if function.__module__ == jobs.__name__ and "data_dir" in parameters:
            job_parser = subparsers.add_parser(
                name, help=function.__doc__, description=function.__doc__
            )
            job_parser.set_defaults(function=function)
            job_parser.add_argument(
                "data_dir", help="the folder with the input tables, as <name>.parquet"
            )
            job_parser.add_argument("result_dir", help="a new folder for the result")
            if "out_dir" in parameters:
                job_parser.add_argument(
                    "--out-dir", help="folder for the files that the job itself writes"
                )
            if "tokenizer_dir" in parameters:
                job_parser.add_argument(
                    "--tokenizer-dir",
                    help="folder of the tokenizer files; by default $TOKENIZER_DIR",
                )

    options = vars(parser.parse_args(argv))
    master, function, result_dir = map(
        options.pop, ("master", "function", "result_dir")
    )
    function(build_session(master), **options).write.parquet(result_dir)


if __name__ == "__main__":
    main()
