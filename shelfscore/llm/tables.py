"""The corpus tables and their declared schemas."""

from shelfscore.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = InputTable("embeddings", "vec_id bigint, embedding array<float>")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
