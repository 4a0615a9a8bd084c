"""Quality importer that normalises the output of all tool versions into one table."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, create_map, expr, lit, try_element_at
from pyspark.sql.types import StringType

from quayside.importers.definition import Importer, Processing, metadata_value
from quayside.importers.genome_quality import QUALITY
from quayside.schemas import schema_of

# Maps a tool version to the factor by which it overstates contamination.
CONTAMINATION_SCALES = {"1.2.0": 1.7}


@dataclass(frozen=True, eq=False)
class NormalizeVersions(Processing):
    """Normalise headers and scales across tool versions, and add version and team columns."""

    versions: DataFrame
    added = schema_of(version_label=StringType(), team=StringType())

    def headers(self, files: DataFrame) -> DataFrame:
        """Rename ``name`` to ``Name`` for known versions, unless the header already has it."""
        header_expr = """IF(version_label IS NOT NULL AND NOT array_contains(header, 'Name'),
            transform(header, cell -> IF(cell = 'name', 'Name', cell)), header)"""
        return self._labelled(files).withColumn("header", expr(header_expr))

    def rows(self, df: DataFrame) -> DataFrame:
        """Rescale contamination by tool version, and add the team from the spec metadata."""
        scales = create_map(
            *(lit(x) for entry in CONTAMINATION_SCALES.items() for x in entry)
        )
        scale = coalesce(try_element_at(scales, "version_label"), lit(1.0))
        return self._labelled(df).withColumns(
            {
                "contamination": col("contamination") / scale,
                "team": metadata_value("team"),
            }
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        labels = self.versions.select("image_digest", "version_label")
        return df.join(labels, "image_digest", "left")


def build_versioned_importer(versions: DataFrame) -> Importer:
    """Build the importer from a lookup table mapping ``image_digest`` to ``version_label``."""
    return replace(QUALITY, processing=NormalizeVersions(versions))
