"""Importer for taxonomy calls. Insert-only, so the first call for each genome is kept."""

from pyspark.sql.types import FloatType, StringType

from quayside.importers.definition import Importer
from quayside.schemas import schema_of

TAXONOMY = Importer(
    module="importers.taxonomy",
    suffix="taxonomy_calls.csv",
    separator=",",
    columns=schema_of(
        Name=StringType(),
        Phylum=StringType(),
        Species=StringType(),
        Percent_Identity=FloatType(),
        Remark=StringType(),
    ),
    key_column="Name",
)
