"""Built-in importers. To add one, define it and register it here."""

from quayside.importers.definition import (
    TABLE_SETTING,
    Importer,
    Processing,
    metadata_value,
)
from quayside.importers.genome_quality import QUALITY
from quayside.importers.taxonomy import TAXONOMY

IMPORTERS = (QUALITY, TAXONOMY)

__all__ = [
    "IMPORTERS",
    "QUALITY",
    "TABLE_SETTING",
    "TAXONOMY",
    "Importer",
    "Processing",
    "metadata_value",
]
