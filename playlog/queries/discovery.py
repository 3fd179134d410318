"""Artist, listener and track similarity queries, and artist graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.analytics import affinity, networks
from playlog.queries.reports import LEAD_PLAYS_SQL
from playlog.schemas import ARTIST, AUDIO_FEATURES, PLAYED, TRACK_ARTIST
from playlog.sources.inputs import read_input, read_inputs


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five similar artists for each artist, ranked by audience overlap."""
    played, links = read_inputs(spark, data_dir, PLAYED, TRACK_ARTIST)
    return affinity.artists_with_similar_audience(played, links)


def _overlaps_sql(memberships_sql: str) -> str:
    """Build SQL for brute-force Jaccard similarity of overlapping sets from (set, member) rows."""
    return f"""
    WITH sized AS (
        SELECT *, count(*) OVER (PARTITION BY set_id) AS size
        FROM (SELECT DISTINCT * FROM ({memberships_sql})) AS listed(set_id, member)
    )
    SELECT a.set_id, b.set_id AS other_id, count(*) AS shared,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.member = b.member AND a.set_id <> b.set_id
    GROUP BY a.set_id, b.set_id, a.size, b.size"""


_AUDIENCES_SQL = """
SELECT artist_id, listener_id FROM played JOIN track_artist USING (track_id)
WHERE artist_position = 0
"""

SIMILAR_ARTISTS_SQL = f"""
SELECT set_id AS artist_id,
       (row_number() OVER (PARTITION BY set_id ORDER BY similarity DESC, other_id))::INT AS place,
       other_id AS other_artist_id, shared AS shared_listeners, similarity
FROM ({_overlaps_sql(_AUDIENCES_SQL)})
QUALIFY place <= 5
"""


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of listeners with similar sets of played tracks."""
    return affinity.listeners_with_similar_library(read_input(spark, data_dir, PLAYED))


SIMILAR_LISTENERS_SQL = f"""
SELECT set_id AS listener_id, other_id AS other_listener_id, shared AS shared_tracks, similarity
FROM ({_overlaps_sql("SELECT listener_id, track_id FROM played")})
WHERE set_id < other_id AND similarity >= 0.3
"""


def similar_tracks_by_sound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five tracks with similar audio features for each track."""
    return affinity.find_similar_tracks(read_input(spark, data_dir, AUDIO_FEATURES))


def frequent_artist_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 50
) -> DataFrame:
    """Return artist pairs and triples frequently played on the same day, for seeding mixes."""
    played, links = read_inputs(spark, data_dir, PLAYED, TRACK_ARTIST)
    return affinity.frequent_artist_itemsets(played, links, min_baskets)


ARTIST_SETS_SQL = f"""
WITH heard AS (
    SELECT DISTINCT listener_id, local_time::DATE AS day, artist_id AS id FROM ({LEAD_PLAYS_SQL})
), pairs AS (
    SELECT listener_id, day, a.id || ',' || b.id AS artist_set, b.id AS highest
    FROM heard a JOIN heard b USING (listener_id, day) WHERE a.id < b.id
)
SELECT *, count(*) AS baskets
FROM (SELECT artist_set, 2 AS set_size FROM pairs
      UNION ALL SELECT artist_set || ',' || id, 3
                FROM pairs JOIN heard USING (listener_id, day) WHERE highest < id)
GROUP BY ALL
HAVING baskets >= 50
"""


def artist_scene_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities (scenes) from shared listeners, regardless of genre tags."""
    return affinity.detect_artist_communities(
        *read_inputs(spark, data_dir, PLAYED, TRACK_ARTIST)
    )


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the graph of artists linked by shared tracks."""
    return networks.collaboration_groups(
        *read_inputs(spark, data_dir, ARTIST, TRACK_ARTIST)
    )


COLLABORATION_GROUPS_SQL = """
WITH RECURSIVE partners AS (
    SELECT DISTINCT a.artist_id AS one, b.artist_id AS other
    FROM track_artist a JOIN track_artist b USING (track_id) WHERE a.artist_id <> b.artist_id
), reached(artist_id, origin) AS (
    SELECT id, id FROM (SELECT id FROM artist UNION SELECT artist_id FROM track_artist)
    UNION
    SELECT other, origin FROM reached JOIN partners ON one = artist_id WHERE origin < other
)
SELECT artist_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM partners WHERE one = artist_id) AS collaborators
FROM (SELECT artist_id, min(origin) AS group_id FROM reached GROUP BY ALL)
"""


def artist_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over listening transitions between artists."""
    return networks.artist_page_rank(
        *read_inputs(spark, data_dir, PLAYED, TRACK_ARTIST)
    )
