"""Quayside loads the delimited output of finished batch jobs into each tenant's typed tables."""

from quayside.errors import (
    AmbiguousMergeError,
    ConcurrentWriteError,
    DeliveryError,
    NoSuchTableError,
    SchemaMismatchError,
)
from quayside.importers import QUALITY, TAXONOMY, Importer, Processing
from quayside.operators.conform import check_columns, conform, stamp_job
from quayside.operators.diff import Comparison
from quayside.operators.matching import Condition, Keys
from quayside.plans.importing import import_deliveries
from quayside.plans.intake import screen_events
from quayside.plans.merging import merge_into, merge_into_each
from quayside.plans.policies import (
    ANY_IMPORT_ORDER,
    ARRIVAL_ORDER,
    KEEP_HISTORY,
    LATEST_JOB,
    Policy,
)
from quayside.plans.scheduled import import_from_folders, import_pending, run_importers
from quayside.plans.single_job import run_import
from quayside.session import build_session
from quayside.sources.scratch import scratch_scope
from quayside.sources.specs import read_specs
from quayside.sources.stores import FolderStore, TableStore, read_delimited_files
from quayside.sources.warehouse import Warehouse

__all__ = [
    "ANY_IMPORT_ORDER",
    "ARRIVAL_ORDER",
    "KEEP_HISTORY",
    "LATEST_JOB",
    "QUALITY",
    "TAXONOMY",
    "AmbiguousMergeError",
    "Comparison",
    "ConcurrentWriteError",
    "Condition",
    "DeliveryError",
    "FolderStore",
    "Importer",
    "Keys",
    "NoSuchTableError",
    "Policy",
    "Processing",
    "SchemaMismatchError",
    "TableStore",
    "Warehouse",
    "build_session",
    "check_columns",
    "conform",
    "import_deliveries",
    "import_from_folders",
    "import_pending",
    "merge_into",
    "merge_into_each",
    "read_delimited_files",
    "read_specs",
    "run_import",
    "run_importers",
    "scratch_scope",
    "screen_events",
    "stamp_job",
]
