"""Document jobs over stored web pages and estate documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyops.operators import documents as D
from skyops.session import read_table


def extract_link_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The navigation link texts of every stored page, in document order."""
    # Reading html takes long per byte, so pages are dealt out instead of staying as the files are split.
    pages = read_table(spark, tables_dir, "pages").select("page_id", "html").repartition("page_id")
    return D.extract_link_titles(pages, container="nav")


# Regular expressions state the result for pages whose navigation markup is
# well formed: the inner text of each 'a' element of each 'nav' element, tags
# removed, the common character references decoded and white space collapsed.
LINK_TITLES_SQL = r"""
WITH n AS (
  SELECT page_id,
         regexp_extract_all(array_to_string(regexp_extract_all(html, '(?is)<nav\b[^>]*>(.*?)</nav>', 1), ' '),
                            '(?is)<a\b[^>]*>(.*?)</a>', 1) AS links
  FROM pages WHERE html IS NOT NULL),
l AS (SELECT page_id, unnest(links) AS inner_html, unnest(generate_series(0, len(links) - 1)) AS link_index
      FROM n WHERE len(links) > 0),
t AS (SELECT page_id, link_index,
             replace(replace(replace(replace(replace(regexp_replace(inner_html, '<[^>]*>', '', 'g'),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS text
      FROM l)
SELECT page_id, CAST(link_index AS INTEGER) AS link_index,
       trim(regexp_replace(text, '[ \t\n\r\f]+', ' ', 'g'), ' ') AS title
FROM t
"""
