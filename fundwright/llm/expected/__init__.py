"""Reference DuckDB SQL defining the expected results of some corpus queries."""

from importlib import resources


def load_statement(name: str) -> str:
    """Return the contents of `<name>.sql` from this package."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
