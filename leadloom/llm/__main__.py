"""Run one corpus report: ``python -m leadloom.llm secret_findings --data-dir corpus``."""

from collections.abc import Sequence

from leadloom import cli
from leadloom.jobs import get_module_jobs
from leadloom.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report named in ``argv``."""
    cli.main(argv, cli.build_parser(get_module_jobs(queries), "leadloom.llm"))


if __name__ == "__main__":
    main()
