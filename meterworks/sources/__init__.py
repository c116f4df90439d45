"""Input sources: a directory of table files, a database, or an installation's raw files.

Jobs accept any `Source` and read tables from it by name, so the same job runs on all three.
"""

from meterworks.sources.base import Combined, Source
from meterworks.sources.database import Database
from meterworks.sources.raw_files import RawFiles
from meterworks.sources.table_folder import TableFolder

__all__ = ["Combined", "Database", "RawFiles", "Source", "TableFolder"]
