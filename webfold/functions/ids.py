"""Content-addressed ids, digests and object-store paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket prefix of the object store that holds page text and images.
OBJECT_BUCKET = "dw-bucket"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def entity_uuid(platform, source_id) -> Column:
    """Lower-case hex sha1 of ``platform || '_' || id``; NULL when either part is NULL."""
    return F.sha1(F.concat(_c(platform), F.lit("_"), _c(source_id)))


def url_md5(url) -> Column:
    """Lower-case hex md5 of the url exactly as given."""
    return F.md5(_c(url))


def dedup_digest(a, b, c) -> Column:
    """sha256 of three text parts joined without a separator (NULL if any part is NULL)."""
    return F.sha2(F.concat(_c(a), _c(b), _c(c)), 256)


def text_object_path(platform, url) -> Column:
    """Object path of a page's stored text: bucket/platform/text/md5(url).txt."""
    return F.concat(F.lit(OBJECT_BUCKET + "/"), _c(platform), F.lit("/text/"), F.md5(_c(url)), F.lit(".txt"))


def image_object_path(platform, url) -> Column:
    """Object path of a fetched image: bucket/platform/images/sha1(url).jpg."""
    return F.concat(F.lit(OBJECT_BUCKET + "/"), _c(platform), F.lit("/images/"), F.sha1(_c(url)), F.lit(".jpg"))
