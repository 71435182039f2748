"""Several inserts run as one unit over a shared, once-read source.

A statement set collects inserts into declared sink tables: a DataFrame
written to a table by position, or an ``INSERT ... SELECT`` statement.  On
``execute`` every source is read once (the first insert keeps its rows for
the others), the inserts run in order, and the call returns only when all of
them finished.  The persisted sources are released afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


@dataclass
class StatementSet:
    spark: SparkSession
    _tables: list[tuple[str, DataFrame]] = field(default_factory=list)
    _statements: list[str] = field(default_factory=list)
    _shared: list[DataFrame] = field(default_factory=list)

    def share(self, df: DataFrame) -> DataFrame:
        """Mark a source read by several inserts; it is scanned once on execute."""
        self._shared.append(df)
        return df

    def add_insert(self, table: str, df: DataFrame) -> "StatementSet":
        """Append the rows of ``df`` to ``table``, column by position."""
        self._tables.append((table, df))
        return self

    def add_insert_sql(self, statement: str) -> "StatementSet":
        """Append the result of an ``INSERT INTO ... SELECT`` statement."""
        self._statements.append(statement)
        return self

    def execute(self) -> None:
        for df in self._shared:
            df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table, df in self._tables:
                df.write.insertInto(table)
            for statement in self._statements:
                self.spark.sql(statement)
        finally:
            for df in self._shared:
                df.unpersist()
