import hashlib
import re

from gridcast.llm.queries import exact_copies


def test_exact_copies_keep_rows_without_an_id_and_of_repeated_ids(documents, scratch):
    rows = [(1, "a  b"), (2, "a b"), (3, None), (4, ""), (None, "a\tb"), (None, "x"), (7, "one"), (7, "two"), (7, "two")]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    found = exact_copies(documents(rows).sparkSession, scratch).collect()
    digests = {(i, hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()) for i, t in rows}
    assert len(found) == 8 and {(r["doc_id"], r["text_sha256"]) for r in found} == digests
    assert {r["doc_id"]: r["keep_id"] for r in found if r["group_size"] > 2} == {1: 1, 2: 1, None: 1}
