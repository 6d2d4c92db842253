"""One configuration for the layer run: where each table lives and how it is stored."""

from __future__ import annotations

from dataclasses import dataclass, field


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


@dataclass(frozen=True)
class LayerConfig:
    """Paths, table format and report parameters shared by every stage.

    Tables are addressed by path, never by catalog name, so each stage can run alone from
    the stored output of the stage before it.  ``table_format`` defaults to Parquet; a
    cluster with a transactional format on its classpath can pass that format's name.
    """

    raw_exports: str
    bronze: str
    silver: str
    top_complaints: str
    by_borough: str
    quarantine: str
    export_ledger: str
    daily_runs: str
    table_format: str = "parquet"
    # "lines": raw_exports is a table of export lines (file_name, line_no, line);
    # "csv": raw_exports is a folder of CSV export files, found by raw_glob below it.
    raw_layout: str = "lines"
    raw_glob: str = "**/*.csv"
    dimensions: tuple[str, ...] = field(default=("complaint_type", "borough"))
    top_k: int = 3

    @classmethod
    def under(cls, root: str, table_format: str = "parquet") -> "LayerConfig":
        """Lay every table out below one root folder, the way a deployment usually does."""
        return cls(
            raw_exports=_join(root, "raw", "exports"),
            bronze=_join(root, "bronze", "service_requests"),
            silver=_join(root, "silver", "service_requests"),
            top_complaints=_join(root, "gold", "top_complaints"),
            by_borough=_join(root, "gold", "by_borough"),
            quarantine=_join(root, "quarantine", "service_requests"),
            export_ledger=_join(root, "bronze", "_loaded_exports"),
            daily_runs=_join(root, "daily"),
            table_format=table_format,
        )
