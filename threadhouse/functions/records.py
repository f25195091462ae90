"""Column rules shared by every table built from the archives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col

# Author name the archive writes for removed accounts (compared exactly).
DELETED_AUTHOR = "[deleted]"
# Body texts that mark a comment as deleted by its author or removed by moderators.
REMOVED_BODIES = ("[deleted]", "[removed]")
# Prefix that turns an author name into the warehouse's author id.
AUTHOR_ID_PREFIX = "t2_"
# Kind prefixes of record ids: post, comment, community.
POST_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"
COMMUNITY_PREFIX = "t5_"
# Dump file name prefixes: posts (submissions) and comments.
POST_DUMP_PREFIX = "RS_"
COMMENT_DUMP_PREFIX = "RC_"


def is_kept_author(col="author") -> Column:
    """True for rows a load keeps: author present and not exactly ``[deleted]``.

    The test is case-sensitive and untrimmed, so ``[Deleted]`` and the empty
    string are kept. NULL authors are dropped.
    """
    c = as_col(col)
    return c.isNotNull() & (c != F.lit(DELETED_AUTHOR))


def author_id(col="author") -> Column:
    """Warehouse author id: the name prefixed with ``t2_`` (NULL stays NULL)."""
    return F.concat(F.lit(AUTHOR_ID_PREFIX), as_col(col))


def dump_month(col="dump_file") -> Column:
    """The ``YYYY-MM`` a dump file name such as ``RC_2015-06`` covers."""
    return F.regexp_extract(as_col(col), r"(\d{4}-\d{2})", 1)


def dump_kind(col="dump_file") -> Column:
    """'submissions' for post dumps, 'comments' for comment dumps, else NULL."""
    c = as_col(col)
    return (
        F.when(c.startswith(POST_DUMP_PREFIX), F.lit("submissions"))
        .when(c.startswith(COMMENT_DUMP_PREFIX), F.lit("comments"))
    )


def char_length(col) -> Column:
    """Length in Unicode code points, without trimming or normalising."""
    return F.char_length(as_col(col))
