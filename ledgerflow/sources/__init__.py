"""Sources: schemas, the source-object catalog and readers (batch, stream, XML)."""

from ledgerflow.sources.catalog import BY_NAME, BY_RAW_TABLE, OBJECTS, RAW_TABLES
from ledgerflow.sources.readers import read_platform, read_raw, read_raw_stream, read_xml_records
from ledgerflow.sources.schemas import PLATFORM_SCHEMAS, RAW_FIELDS, raw_schema

__all__ = [
    "BY_NAME", "BY_RAW_TABLE", "OBJECTS", "PLATFORM_SCHEMAS", "RAW_FIELDS", "RAW_TABLES",
    "raw_schema", "read_platform", "read_raw", "read_raw_stream", "read_xml_records",
]
