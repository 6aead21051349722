"""Reading input tables and writing the engine's own tables."""

from closebook.sources.tables import InputTables
from closebook.sources.store import TableStore

__all__ = ["InputTables", "TableStore"]
