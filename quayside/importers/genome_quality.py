"""Importer for genome quality reports. Upserts by genome name, keeping the latest assessment."""

from pyspark.sql.types import FloatType, IntegerType, StringType

from quayside.importers.definition import Importer
from quayside.schemas import schema_of

QUALITY = Importer(
    module="importers.genome_quality",
    suffix="quality_report.tsv",
    separator="\t",
    # Quality report columns, in the order written by the assessment tool.
    columns=schema_of(
        Name=StringType(),
        Completeness=FloatType(),
        Contamination=FloatType(),
        Completeness_Model_Used=StringType(),
        Translation_Table_Used=IntegerType(),
        Coding_Density=FloatType(),
        Contig_N50=IntegerType(),
        Average_Gene_Length=FloatType(),
        Genome_Size=IntegerType(),
        GC_Content=FloatType(),
        Total_Coding_Sequences=IntegerType(),
        Total_Contigs=IntegerType(),
        Max_Contig_Length=IntegerType(),
        Additional_Notes=StringType(),
    ),
    key_column="Name",
    update=True,
)
