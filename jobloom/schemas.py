"""Column lists and schemas shared by the jobs."""

from pyspark.sql import types as T

S = T.StringType()

# Columns of the description store, in stored order.
STORE_SCHEMA = T.StructType(
    [T.StructField(name, S) for name in (
        "job_id", "source", "description", "summary", "education_requirements",
        "ai_summary", "ai_education_requirements", "ai_degree_level")]
    + [T.StructField("deleted", T.BooleanType()), T.StructField("fetched_date", S)]
)
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]
ANALYSIS_COLUMNS = ["ai_summary", "ai_education_requirements", "ai_degree_level"]

# Text columns of a staged listing row (one staged dataset per source).
STAGED_COLUMNS = [
    "scraper", "job_id", "kw_idx", "kw", "title", "organization", "department",
    "location", "remote", "posted_date", "url", "salary", "category",
    "employment_type", "remote_or_lab", "description", "summary",
    "education_requirements",
]

# The published board: 17 listing columns, the dataset name and two scores.
BOARD_TEXT_COLUMNS = [
    "title", "organization", "department", "location", "remote", "posted_date",
    "kw", "kw_idx", "url", "salary", "category", "employment_type", "job_id",
    "remote_or_lab", "description", "summary", "education_requirements",
]
BOARD_COLUMNS = BOARD_TEXT_COLUMNS + ["scraper", "kw_num", "kw_idx1"]

# Listing fields a search hit carries besides its position.
HIT_FIELDS = [
    "title", "organization", "department", "location", "url", "salary",
    "category", "posted_date", "priority", "employment_type", "job_id",
]
HIT_COLUMNS = (["hit_uid", "source", "channel", "query_pos", "page_no", "row_pos",
                "captured_at"] + HIT_FIELDS)

# One row per (source, channel, job_id) after collapsing hits.
LISTING_COLUMNS = [
    "source", "channel", "job_id", "kw_idx", "kw", "title", "organization",
    "department", "location", "url", "salary", "category", "posted_date",
    "priority", "employment_type", "query_pos", "page_no", "row_pos",
]
SOURCE_LISTING_COLUMNS = LISTING_COLUMNS + [
    "remote_or_lab", "remote", "kw_num", "kw_idx1", "rank"]

# Fields each page layout yields, in declared order.
CARD_FIELDS = ["title", "organization", "location", "url", "salary", "category",
               "posted_date", "priority", "job_code"]
TABLE_FIELDS = ["title", "department", "location", "posted_date", "employment_type",
                "url", "job_id"]
GRID_FIELDS = ["title", "department", "location", "url", "posted_date", "job_id"]
PAGE_KEY_COLUMNS = ["chain_id", "source", "channel", "query_pos", "page_no"]
EXTRACTED_HIT_COLUMNS = PAGE_KEY_COLUMNS + ["row_pos"] + [
    "title", "organization", "department", "location", "url", "salary",
    "category", "posted_date", "priority", "employment_type", "job_id"]


def struct_of(names, types=None):
    """A StructType of nullable fields, strings unless ``types`` says otherwise."""
    types = types or {}
    return T.StructType([T.StructField(n, types.get(n, S)) for n in names])
