"""Reference SQL (DuckDB dialect) stating what the models and marts return.

Each constant is a complete query over the raw tables and seeds registered as
views under their own names. They are written straight from the definitions,
without the partitioning and pre-aggregation of the Spark plans, and serve as
independent statements of the results in tests.
"""

from __future__ import annotations

# Shared definitions: surrogate keys, newest-load rows and the models.
MODEL_CTES = r"""
dim_tournaments AS (
    SELECT md5(coalesce(tournament_page, '_dbt_utils_surrogate_key_null_')) AS tournament_id,
           tournament_page AS tournament_url,
           try_strptime(split_part(data_date, 'T', 1), '%Y-%m-%d')::DATE AS tournament_date,
           data_name AS tournament_name, data_organizer AS organizer, data_format AS format,
           try_cast(data_players AS INTEGER) AS player_count, data_winner AS winner_name
    FROM tournaments
    QUALIFY row_number() OVER (PARTITION BY tournament_page ORDER BY _load_id DESC, _row_id DESC) = 1
),
latest_decks AS (
    SELECT *, md5(concat_ws('-', coalesce(player, '_dbt_utils_surrogate_key_null_'),
                                 coalesce(tournament, '_dbt_utils_surrogate_key_null_'))) AS participant_id
    FROM participant_deck
    QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY _load_id DESC, _row_id DESC) = 1
),
dim_participants AS (
    SELECT participant_id, md5(coalesce(tournament, '_dbt_utils_surrogate_key_null_')) AS tournament_id,
           player AS player_name, tournament AS tournament_url, decklist_link, _row_id AS source_id
    FROM latest_decks
),
deck_lines AS (
    SELECT d.participant_id, d._row_id, l.line.name AS name, l.line.code AS code,
           l.line.quantity AS quantity, l.line.kind AS kind
    FROM latest_decks d, (SELECT unnest(d.decklist) AS line) l
),
stg_deck_cards AS (
    SELECT md5(concat_ws('-', coalesce(_row_id, '_dbt_utils_surrogate_key_null_'),
                              coalesce(name, '_dbt_utils_surrogate_key_null_'),
                              coalesce(kind, '_dbt_utils_surrogate_key_null_'),
                              coalesce(card_code, '_dbt_utils_surrogate_key_null_'))) AS card_entry_id,
           _row_id AS source_participant_id, name AS card_name, card_code, kind AS card_kind,
           sum(quantity)::BIGINT AS quantity, participant_id
    FROM (SELECT *, CASE WHEN kind = 'creature' THEN code END AS card_code FROM deck_lines)
    GROUP BY participant_id, _row_id, name, kind, card_code
),
fct_deck_composition AS (
    SELECT participant_id, card_entry_id, card_name, card_code, quantity, card_kind FROM stg_deck_cards
),
dim_cards AS (
    SELECT md5(concat_ws('-', coalesce(card_name, '_dbt_utils_surrogate_key_null_'),
                              coalesce(card_kind, '_dbt_utils_surrogate_key_null_'),
                              coalesce(card_code, '_dbt_utils_surrogate_key_null_'))) AS card_id,
           card_name, card_code, card_kind
    FROM (SELECT DISTINCT card_name, card_code, card_kind FROM stg_deck_cards)
),
deck_names AS (SELECT DISTINCT participant_id, name FROM deck_lines),
rule_hits AS (
    SELECT n.participant_id, r.archetype, r.sub_archetype, r.rule_order,
           CASE WHEN r.card_name_2 IS NULL THEN 1 ELSE 2 END AS score
    FROM deck_names n JOIN archetype_rules r ON n.name = r.card_name_1
    WHERE r.card_name_2 IS NULL OR EXISTS (
        SELECT 1 FROM deck_names n2 WHERE n2.participant_id = n.participant_id AND n2.name = r.card_name_2)
),
dim_deck_archetypes AS (
    SELECT participant_id, archetype, sub_archetype FROM rule_hits
    QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY score DESC, rule_order ASC) = 1
),
fct_matches AS (
    SELECT md5(concat_ws('-', coalesce(tournament, '_dbt_utils_surrogate_key_null_'),
                              coalesce(p1, '_dbt_utils_surrogate_key_null_'),
                              coalesce("round", '_dbt_utils_surrogate_key_null_'))) AS match_id,
           md5(coalesce(tournament, '_dbt_utils_surrogate_key_null_')) AS tournament_id,
           md5(concat_ws('-', coalesce(p1, '_dbt_utils_surrogate_key_null_'),
                              coalesce(tournament, '_dbt_utils_surrogate_key_null_'))) AS participant_id,
           md5(concat_ws('-', coalesce(p2, '_dbt_utils_surrogate_key_null_'),
                              coalesce(tournament, '_dbt_utils_surrogate_key_null_'))) AS opponent_id,
           tournament AS tournament_url, "round", p1 AS player_name, p2 AS opponent_name, result
    FROM participant_matches
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY _load_id DESC, _row_id DESC) = 1
),
dim_sets AS (
    SELECT set_name, abbreviation AS set_abbreviation, release_date,
           (release_date - INTERVAL 1 DAY)::DATE AS online_start_date
    FROM release_sets
),
tournament_periods AS (
    SELECT t.tournament_id, t.tournament_date, s.set_name
    FROM dim_tournaments t LEFT JOIN release_sets s ON t.tournament_date >= s.release_date
    QUALIFY row_number() OVER (PARTITION BY t.tournament_id ORDER BY s.release_date DESC, s.set_name ASC) = 1
),
participant_facts AS (
    SELECT p.participant_id, p.tournament_id, p.player_name, p.tournament_url,
           tp.tournament_date, tp.set_name, a.archetype, a.sub_archetype
    FROM dim_participants p
    LEFT JOIN tournament_periods tp USING (tournament_id)
    LEFT JOIN dim_deck_archetypes a USING (participant_id)
)
"""


def with_models(select: str) -> str:
    return "WITH " + MODEL_CTES + ",\nresult AS (" + select + ")\nSELECT * FROM result"


def pct_sql(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) > 0 THEN ((20000 * ({a}) + ({b})) // (2 * ({b})))::DOUBLE / 100 END"


DIM_TOURNAMENTS_SQL = with_models("SELECT * FROM dim_tournaments")
DIM_PARTICIPANTS_SQL = with_models("SELECT * FROM dim_participants")
FCT_MATCHES_SQL = with_models("SELECT * FROM fct_matches")
STG_DECK_CARDS_SQL = with_models(
    "SELECT card_entry_id, source_participant_id, card_name, card_code, card_kind, quantity FROM stg_deck_cards")
FCT_DECK_COMPOSITION_SQL = with_models("SELECT * FROM fct_deck_composition")
DIM_CARDS_SQL = with_models("SELECT * FROM dim_cards")
DIM_SETS_SQL = with_models("SELECT * FROM dim_sets")
CLASSIFY_DECKS_SQL = with_models("SELECT * FROM dim_deck_archetypes")
TOURNAMENT_RELEASE_PERIOD_SQL = with_models("SELECT * FROM tournament_periods")

ARCHETYPE_STATS_SQL = with_models(f"""
    SELECT f.set_name, f.archetype, f.sub_archetype, count(*)::BIGINT AS total_matches,
           count(*) FILTER (WHERE m.result = 'WIN')::BIGINT AS wins,
           count(*) FILTER (WHERE m.result = 'LOSS')::BIGINT AS losses,
           count(*) FILTER (WHERE m.result = 'TIE')::BIGINT AS ties,
           {pct_sql("count(*) FILTER (WHERE m.result = 'WIN')", "count(*)")} AS win_rate
    FROM fct_matches m JOIN participant_facts f USING (participant_id)
    WHERE f.archetype IS NOT NULL
    GROUP BY 1, 2, 3""")

ARCHETYPE_MATCHUPS_SQL = with_models(f"""
    SELECT f.set_name, f.archetype AS p1_archetype, f.sub_archetype AS p1_sub_archetype,
           coalesce(o.archetype, 'Unknown') AS p2_archetype, coalesce(o.sub_archetype, 'Unknown') AS p2_sub_archetype,
           count(*)::BIGINT AS total_matches,
           count(*) FILTER (WHERE m.result = 'WIN')::BIGINT AS wins,
           count(*) FILTER (WHERE m.result = 'LOSS')::BIGINT AS losses,
           count(*) FILTER (WHERE m.result = 'TIE')::BIGINT AS ties,
           {pct_sql("count(*) FILTER (WHERE m.result IN ('WIN', 'TIE'))", "count(*)")} AS win_ties_rate,
           {pct_sql("count(*) FILTER (WHERE m.result = 'WIN')", "count(*)")} AS win_no_ties_rate
    FROM fct_matches m JOIN participant_facts f USING (participant_id)
    LEFT JOIN dim_deck_archetypes o ON o.participant_id = m.opponent_id
    WHERE f.archetype IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5""")

CARDS_USED_SQL = with_models("""
    SELECT f.set_name, c.card_name, c.card_code, c.card_kind, sum(c.quantity)::BIGINT AS total_used,
           count(DISTINCT c.participant_id)::BIGINT AS decks_containing
    FROM fct_deck_composition c LEFT JOIN participant_facts f USING (participant_id)
    GROUP BY 1, 2, 3, 4""")

ARCHETYPE_CARD_STAPLES_SQL = with_models(f"""
    SELECT a.archetype, c.card_name, c.card_code, c.card_kind,
           count(DISTINCT c.participant_id)::BIGINT AS decks_with_card,
           any_value(t.n)::BIGINT AS total_archetype_decks,
           {pct_sql("count(DISTINCT c.participant_id)", "any_value(t.n)")} AS inclusion_rate,
           ((200 * sum(c.quantity) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS mean_quantity
    FROM fct_deck_composition c JOIN dim_deck_archetypes a USING (participant_id)
    JOIN (SELECT archetype, count(*) AS n FROM dim_deck_archetypes GROUP BY 1) t USING (archetype)
    GROUP BY 1, 2, 3, 4""")

DECK_ANALYSIS_SQL = with_models("""
    SELECT f.set_name, f.player_name, f.tournament_url, mc.total_matches, mc.wins, mc.losses, mc.ties,
           CASE WHEN mc.total_matches > 0 THEN mc.wins / mc.total_matches ELSE 0.0 END AS win_rate
    FROM participant_facts f LEFT JOIN (
        SELECT participant_id, count(*)::BIGINT AS total_matches,
               count(*) FILTER (WHERE result = 'WIN')::BIGINT AS wins,
               count(*) FILTER (WHERE result = 'LOSS')::BIGINT AS losses,
               count(*) FILTER (WHERE result = 'TIE')::BIGINT AS ties
        FROM fct_matches GROUP BY 1) mc USING (participant_id)""")

TOURNAMENT_ANALYSIS_SQL = with_models("""
    SELECT t.*, tp.set_name, coalesce(mc.n, 0)::BIGINT AS total_matches
    FROM dim_tournaments t LEFT JOIN tournament_periods tp USING (tournament_id)
    LEFT JOIN (SELECT tournament_id, count(*) AS n FROM fct_matches GROUP BY 1) mc USING (tournament_id)""")

MONTHLY_META_SHIFTS_SQL = with_models(f"""
    SELECT month AS tournament_month, archetype, archetype_participants, total_participants, total_matches, wins,
           {pct_sql("archetype_participants", "total_participants")} AS meta_share,
           {pct_sql("wins", "total_matches")} AS win_rate
    FROM (
        SELECT date_trunc('month', f.tournament_date)::DATE AS month, f.archetype,
               count(DISTINCT f.participant_id)::BIGINT AS archetype_participants,
               coalesce(sum(mc.total), 0)::BIGINT AS total_matches,
               coalesce(sum(mc.wins), 0)::BIGINT AS wins
        FROM participant_facts f LEFT JOIN (
            SELECT participant_id, count(*) AS total, count(*) FILTER (WHERE result = 'WIN') AS wins
            FROM fct_matches GROUP BY 1) mc USING (participant_id)
        WHERE f.archetype IS NOT NULL AND f.tournament_date IS NOT NULL
        GROUP BY 1, 2
    ) JOIN (
        SELECT date_trunc('month', tournament_date)::DATE AS month, count(DISTINCT participant_id)::BIGINT AS total_participants
        FROM participant_facts WHERE tournament_date IS NOT NULL GROUP BY 1
    ) USING (month)""")

PLAYER_LIFETIME_STATS_SQL = with_models(f"""
    SELECT s.player_name, s.total_matches, s.wins, s.losses, s.ties, fav.archetype AS favorite_archetype,
           {pct_sql("s.wins", "s.total_matches")} AS win_rate
    FROM (
        SELECT p.player_name, count(*)::BIGINT AS total_matches,
               count(*) FILTER (WHERE m.result = 'WIN')::BIGINT AS wins,
               count(*) FILTER (WHERE m.result = 'LOSS')::BIGINT AS losses,
               count(*) FILTER (WHERE m.result = 'TIE')::BIGINT AS ties
        FROM dim_participants p JOIN fct_matches m USING (participant_id) GROUP BY 1
    ) s LEFT JOIN (
        SELECT player_name, archetype FROM (
            SELECT p.player_name, a.archetype, count(*) AS n
            FROM dim_participants p JOIN fct_matches m USING (participant_id)
            JOIN dim_deck_archetypes a USING (participant_id) GROUP BY 1, 2)
        QUALIFY row_number() OVER (PARTITION BY player_name ORDER BY n DESC, archetype ASC) = 1
    ) fav USING (player_name)""")

# ---------------------------------------------------------------- suggestions

# ---------------------------------------------------------------- metric queries

def _over(mart_sql: str, select: str) -> str:
    """A query over a mart's rows: the mart becomes the CTE ``model``."""
    body = mart_sql[: mart_sql.rindex("SELECT * FROM result")]
    return body + ",\nmodel AS (SELECT * FROM result)\n" + select


METRICS_ARCHETYPE_STATS_SQL = _over(ARCHETYPE_STATS_SQL, """
    SELECT archetype, sum(total_matches)::BIGINT AS total_matches, sum(wins)::BIGINT AS total_wins,
           sum(losses)::BIGINT AS total_losses, sum(ties)::BIGINT AS total_ties, avg(win_rate) AS avg_win_rate
    FROM model GROUP BY 1""")
METRICS_MONTHLY_META_SHIFTS_SQL = _over(MONTHLY_META_SHIFTS_SQL, """
    SELECT tournament_month, sum(archetype_participants)::BIGINT AS archetype_participants,
           sum(total_participants)::BIGINT AS total_participants, sum(total_matches)::BIGINT AS total_matches,
           sum(wins)::BIGINT AS total_wins, avg(meta_share) AS avg_meta_share, avg(win_rate) AS avg_win_rate
    FROM model GROUP BY 1""")
METRICS_ARCHETYPE_MATCHUPS_SQL = _over(ARCHETYPE_MATCHUPS_SQL, """
    SELECT p1_archetype, p2_archetype, sum(total_matches)::BIGINT AS total_matches, sum(wins)::BIGINT AS total_wins,
           sum(losses)::BIGINT AS total_losses, sum(ties)::BIGINT AS total_ties,
           avg(win_ties_rate) AS win_ties_rate, avg(win_no_ties_rate) AS win_no_ties_rate
    FROM model GROUP BY 1, 2""")
METRICS_CARDS_USED_SQL = _over(CARDS_USED_SQL, """
    SELECT card_name, card_kind, sum(total_used)::BIGINT AS total_used, sum(decks_containing)::BIGINT AS decks_containing
    FROM model GROUP BY 1, 2""")
METRICS_CARD_STAPLES_SQL = _over(ARCHETYPE_CARD_STAPLES_SQL, """
    SELECT archetype, card_name, sum(decks_with_card)::BIGINT AS decks_with_card,
           sum(total_archetype_decks)::BIGINT AS total_archetype_decks,
           avg(inclusion_rate) AS avg_inclusion_rate, avg(mean_quantity) AS avg_mean_quantity
    FROM model GROUP BY 1, 2""")
METRICS_TOURNAMENT_ANALYSIS_SQL = _over(TOURNAMENT_ANALYSIS_SQL, """
    SELECT format, set_name, sum(player_count)::BIGINT AS player_count, sum(total_matches)::BIGINT AS total_matches
    FROM model GROUP BY 1, 2""")
METRICS_DECK_ANALYSIS_SQL = _over(DECK_ANALYSIS_SQL, """
    SELECT set_name, sum(total_matches)::BIGINT AS total_matches, sum(wins)::BIGINT AS total_wins,
           sum(losses)::BIGINT AS total_losses, sum(ties)::BIGINT AS total_ties, avg(win_rate) AS avg_win_rate
    FROM model GROUP BY 1""")
METRICS_CARDS_SQL = _over(DIM_CARDS_SQL, "SELECT DISTINCT card_id, card_name, card_code, card_kind FROM model")
METRICS_MATCHES_SQL = _over(FCT_MATCHES_SQL, 'SELECT "round", result, count(*)::BIGINT AS match_count FROM model GROUP BY 1, 2')


# ---------------------------------------------------------------- loads

def _newest_per_key(table: str, keys: str) -> str:
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY _load_id DESC, _row_id DESC) AS rn FROM {table}) WHERE rn = 1")


MERGE_TOURNAMENT_LOADS_SQL = _newest_per_key("tournaments", "tournament_page")
MERGE_STANDINGS_LOADS_SQL = _newest_per_key("tournament_participants", "tournament_link, name")
MERGE_MATCH_LOADS_SQL = _newest_per_key("participant_matches", 'tournament, "round", p1')
MERGE_DECK_LOADS_SQL = _newest_per_key("participant_deck", "tournament, player")
DECK_CARD_ROWS_SQL = f"""
    SELECT parent_row_id, (pos - 1)::INTEGER AS position, line.name AS name, line.code AS code,
           line.quantity AS quantity, line.kind AS kind
    FROM (SELECT _row_id AS parent_row_id, unnest(decklist) AS line, generate_subscripts(decklist, 1) AS pos
          FROM ({MERGE_DECK_LOADS_SQL}))"""
SELECT_EVENT_MONTH_SQL = """
    WITH dated AS (SELECT *, try_strptime(split_part(date, 'T', 1), '%Y-%m-%d')::DATE AS d FROM tournaments),
         latest AS (SELECT date_trunc('month', max(d))::DATE AS m FROM dated)
    SELECT dated.* EXCLUDE (d) FROM dated, latest
    WHERE dated.d >= latest.m AND dated.d < (latest.m + INTERVAL 1 MONTH)::DATE"""


# ---------------------------------------------------------------- serving and ad-hoc analyses

_TOP_ARCHETYPE = """top AS (
    SELECT archetype FROM dim_deck_archetypes GROUP BY 1 ORDER BY count(*) DESC, archetype ASC LIMIT 1)"""

SMOKE_ARCHETYPE_WIN_RATE_SQL = _over(ARCHETYPE_STATS_SQL, f""", {_TOP_ARCHETYPE}
    SELECT archetype, avg(win_rate) AS avg_win_rate FROM model WHERE archetype = (SELECT archetype FROM top)
    GROUP BY 1""")
SMOKE_TOP_STAPLES_SQL = _over(ARCHETYPE_CARD_STAPLES_SQL, f""", {_TOP_ARCHETYPE}
    SELECT card_name, avg(inclusion_rate) AS avg_inclusion_rate FROM model
    WHERE archetype = (SELECT archetype FROM top)
    GROUP BY 1 ORDER BY avg_inclusion_rate DESC, card_name ASC LIMIT 10""")
SMOKE_TOP_MATCHUPS_SQL = _over(ARCHETYPE_MATCHUPS_SQL, f""", {_TOP_ARCHETYPE}
    SELECT p1_archetype, avg(win_no_ties_rate) AS win_no_ties_rate FROM model
    WHERE p2_archetype = (SELECT archetype FROM top)
    GROUP BY 1 ORDER BY win_no_ties_rate DESC, p1_archetype ASC LIMIT 5""")
MATCHES_INVOLVING_ARCHETYPE_SQL = with_models(f"""
    WITH {_TOP_ARCHETYPE},
    pattern AS (SELECT '%' || lower(archetype) || '%' AS p FROM top)
    SELECT m.match_id, m.participant_id, m.opponent_id, m.result, a.archetype AS player_archetype,
           o.archetype AS opponent_archetype
    FROM fct_matches m LEFT JOIN dim_deck_archetypes a ON a.participant_id = m.participant_id
    LEFT JOIN dim_deck_archetypes o ON o.participant_id = m.opponent_id
    WHERE lower(a.archetype) LIKE (SELECT p FROM pattern) OR lower(o.archetype) LIKE (SELECT p FROM pattern)""")
DECKS_WITH_CARD_IN_ARCHETYPE_SQL = with_models(f"""
    WITH {_TOP_ARCHETYPE},
    pattern AS (SELECT '%' || lower(archetype) || '%' AS p FROM top),
    card AS (
        SELECT c.card_name FROM fct_deck_composition c JOIN dim_deck_archetypes a USING (participant_id)
        WHERE a.archetype = (SELECT archetype FROM top)
        GROUP BY 1 ORDER BY count(DISTINCT c.participant_id) DESC, c.card_name ASC LIMIT 1),
    chosen AS (
        SELECT a.participant_id FROM dim_deck_archetypes a
        WHERE lower(a.archetype) LIKE (SELECT p FROM pattern)
          AND EXISTS (SELECT 1 FROM fct_deck_composition c
                      WHERE c.participant_id = a.participant_id AND c.card_name = (SELECT card_name FROM card)))
    SELECT c.participant_id, c.card_name FROM fct_deck_composition c JOIN chosen USING (participant_id)""")


# ---------------------------------------------------------------- quality checks

def _select_of(sql: str) -> str:
    """The defining query of a wrapped model or mart constant."""
    start = sql.index("result AS (") + len("result AS (")
    return sql[start: sql.rindex(")\nSELECT * FROM result")]


_MART_SQL = {
    "archetype_stats": ARCHETYPE_STATS_SQL,
    "archetype_matchups": ARCHETYPE_MATCHUPS_SQL,
    "cards_used": CARDS_USED_SQL,
    "archetype_card_staples": ARCHETYPE_CARD_STAPLES_SQL,
    "deck_analysis": DECK_ANALYSIS_SQL,
    "tournament_analysis": TOURNAMENT_ANALYSIS_SQL,
    "monthly_meta_shifts": MONTHLY_META_SHIFTS_SQL,
    "player_lifetime_stats": PLAYER_LIFETIME_STATS_SQL,
}

ALL_MODEL_CTES = (
    MODEL_CTES + ",\n"
    + "stg_tournaments AS (SELECT * FROM dim_tournaments),\n"
    + "stg_participants AS (SELECT * FROM dim_participants),\n"
    + "stg_matches AS (SELECT * FROM fct_matches),\n"
    + ",\n".join(f"{name} AS ({_select_of(sql)})" for name, sql in _MART_SQL.items())
)


def _with_all(select: str) -> str:
    return "WITH " + ALL_MODEL_CTES + "\n" + select


def _quality_check_sql():
    from metaforge.plans.quality import ACCEPTED_VALUES, RELATIONSHIPS, UNIQUE, UNIQUE_COMBINATIONS

    unique = " UNION ALL ".join(
        f"SELECT '{model}' AS model, '{col}' AS column_name, {col}::VARCHAR AS value, count(*)::BIGINT AS occurrences "
        f"FROM {model} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
        for model, col in UNIQUE
    )
    accepted = " UNION ALL ".join(
        f"SELECT '{model}' AS model, '{col}' AS column_name, {col} AS value, count(*)::BIGINT AS failing_rows "
        f"FROM {model} WHERE {col} IS NOT NULL AND {col} NOT IN ({', '.join(repr(v) for v in values)}) GROUP BY {col}"
        for model, col, values in ACCEPTED_VALUES
    )
    relationships = " UNION ALL ".join(
        f"SELECT '{child}' AS child, '{col}' AS column_name, c.{col} AS value, count(*)::BIGINT AS failing_rows, "
        f"'{severity}' AS severity FROM {child} c WHERE c.{col} IS NOT NULL AND c.{col} NOT IN "
        f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY c.{col}"
        for child, col, parent, pcol, severity in RELATIONSHIPS
    )
    combos = " UNION ALL ".join(
        f"SELECT '{model}' AS model, concat_ws('|', {', '.join(f'coalesce({c}::VARCHAR, {chr(39)}{chr(39)})' for c in cols)}) "
        f"AS combination, count(*)::BIGINT AS occurrences FROM {model} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
        for model, cols in UNIQUE_COMBINATIONS
    )
    return unique, accepted, relationships, combos


_UQ, _AV, _REL, _COMBO = _quality_check_sql()
CHECK_UNIQUE_SQL = _with_all(_UQ)
CHECK_ACCEPTED_VALUES_SQL = _with_all(_AV)
CHECK_RELATIONSHIPS_SQL = _with_all(_REL)
CHECK_UNIQUE_COMBINATIONS_SQL = _with_all(_COMBO)
CHECK_NONCREATURE_CODES_ABSENT_SQL = _with_all(
    "SELECT card_name, card_kind, card_code FROM stg_deck_cards "
    "WHERE card_kind IN ('trainer', 'energy') AND card_code IS NOT NULL")
CHECK_CREATURE_CODES_PRESENT_SQL = _with_all(
    "SELECT card_name, card_kind, card_code FROM stg_deck_cards WHERE card_kind = 'creature' AND card_code IS NULL")
CHECK_SINGLE_CARD_IDENTITY_SQL = _with_all(
    "SELECT card_name, card_kind, count(DISTINCT card_id)::BIGINT AS card_id_count FROM dim_cards "
    "WHERE card_kind IN ('trainer', 'energy') GROUP BY 1, 2 HAVING count(DISTINCT card_id) > 1")


ARCHETYPE_META_TREND_SQL = _over(MONTHLY_META_SHIFTS_SQL, """
    SELECT n.tournament_month, n.archetype, n.meta_share, b.meta_share AS previous_meta_share,
           (round(n.meta_share * 100)::BIGINT - round(b.meta_share * 100)::BIGINT) / 100.0 AS meta_share_change,
           n.win_rate, b.win_rate AS previous_win_rate,
           (round(n.win_rate * 100)::BIGINT - round(b.win_rate * 100)::BIGINT) / 100.0 AS win_rate_change
    FROM model n LEFT JOIN model b
      ON b.archetype = n.archetype AND (b.tournament_month + INTERVAL 1 MONTH)::DATE = n.tournament_month""")

PLAYER_EVENT_HISTORY_SQL = with_models(f"""
    SELECT s.name AS player_name, s.tournament_link AS tournament_url, tp.set_name,
           try_cast(s.place AS INTEGER) AS place, s.record, s.deck AS site_deck, a.archetype,
           mc.total_matches, mc.wins, {pct_sql("mc.wins", "mc.total_matches")} AS win_rate
    FROM (SELECT *, md5(concat_ws('-', coalesce(name, '_dbt_utils_surrogate_key_null_'),
                                      coalesce(tournament_link, '_dbt_utils_surrogate_key_null_'))) AS pid
          FROM ({_newest_per_key("tournament_participants", "tournament_link, name")})) s
    LEFT JOIN tournament_periods tp
      ON tp.tournament_id = md5(coalesce(s.tournament_link, '_dbt_utils_surrogate_key_null_'))
    LEFT JOIN dim_deck_archetypes a ON a.participant_id = s.pid
    LEFT JOIN (SELECT participant_id, count(*)::BIGINT AS total_matches,
                      count(*) FILTER (WHERE result = 'WIN')::BIGINT AS wins
               FROM fct_matches GROUP BY 1) mc ON mc.participant_id = s.pid""")


# ---------------------------------------------------------------- loads, games, field and labels

def _load_changes(table: str, keys: str, content: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, _load_id AS load_id, sum(n)::BIGINT AS delivered_rows,
           count(*) FILTER (WHERE seen IS NULL)::BIGINT AS new_keys,
           count(*) FILTER (WHERE seen IS NOT NULL AND before IS DISTINCT FROM content)::BIGINT AS changed_keys,
           count(*) FILTER (WHERE seen IS NOT NULL AND before IS NOT DISTINCT FROM content)::BIGINT AS unchanged_keys
    FROM (SELECT *, lag(1) OVER w AS seen, lag(content) OVER w AS before
          FROM (SELECT {keys}, _load_id, {content} AS content, count(*) OVER (PARTITION BY _load_id, {keys}) AS n
                FROM (SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY _load_id, _row_id) = 1)
                QUALIFY row_number() OVER (PARTITION BY _load_id, {keys} ORDER BY _row_id DESC) = 1)
          WINDOW w AS (PARTITION BY {keys} ORDER BY _load_id))
    GROUP BY _load_id"""


REPLAY_STAGED_LOADS_SQL = f"""
SELECT *, (sum(new_keys) OVER (PARTITION BY table_name ORDER BY load_id))::BIGINT AS stored_rows FROM (
    {_load_changes("tournaments", "tournament_page",
                   "[data_date, data_time, data_name, data_organizer, data_format, data_players, data_winner, date]::VARCHAR")}
    UNION ALL {_load_changes("tournament_participants", "tournament_link, name",
                             "[place, record, deck, points, decklist_link, matches]::VARCHAR")}
    UNION ALL {_load_changes("participant_deck", "tournament, player", "coalesce(decklist_link, '-') || to_json(decklist)::VARCHAR")}
    UNION ALL {_load_changes("participant_matches", 'tournament, "round", p1', "[p2, result]::VARCHAR")})"""

RECONCILE_GAMES_SQL = f"""
WITH reports AS (SELECT *, CASE WHEN result IN ('WIN', 'LOSS', 'TIE') THEN result END AS stated
                 FROM ({MERGE_MATCH_LOADS_SQL}) WHERE p2 <> 'BYE' AND p1 <> p2),
games AS (
    SELECT tournament, "round", least(p1, p2) AS player_1, greatest(p1, p2) AS player_2, count(*)::INTEGER AS reports,
           max(stated) FILTER (WHERE p1 < p2) AS a,
           max(CASE stated WHEN 'WIN' THEN 'LOSS' WHEN 'LOSS' THEN 'WIN' ELSE stated END) FILTER (WHERE p1 > p2) AS b
    FROM reports GROUP BY ALL)
SELECT tournament, "round", player_1, player_2, CASE WHEN a <> b THEN NULL ELSE coalesce(a, b) END AS result, reports,
       CASE WHEN a = b THEN 'agreed' WHEN a <> b THEN 'conflict' WHEN a IS NULL AND b IS NULL THEN 'unknown' ELSE 'single' END AS status
FROM games"""

DECK_CHOICE_BY_PERIOD_SQL = with_models("""
    WITH labelled AS (SELECT set_name, archetype FROM participant_facts WHERE archetype IS NOT NULL),
    field AS (SELECT set_name, archetype, count(*)::BIGINT AS participants,
                     sum(count(*)) OVER (PARTITION BY set_name) AS total
              FROM labelled GROUP BY set_name, archetype),
    rates AS (SELECT f.set_name, f.archetype, o.archetype AS opponent, count(*) FILTER (WHERE m.result = 'WIN') / count(*) AS rate
              FROM fct_matches m JOIN participant_facts f USING (participant_id)
              JOIN dim_deck_archetypes o ON o.participant_id = m.opponent_id
              WHERE f.archetype IS NOT NULL GROUP BY 1, 2, 3),
    expected AS (SELECT r.set_name, r.archetype, sum(o.participants) AS covered, sum(r.rate * o.participants) AS weighted
                 FROM rates r JOIN field o ON r.set_name IS NOT DISTINCT FROM o.set_name AND r.opponent = o.archetype GROUP BY 1, 2)
    SELECT f.set_name, f.archetype, participants, (participants / total)::DOUBLE AS field_share,
           (weighted / covered)::DOUBLE AS expected_win_rate, (coalesce(covered, 0) / total)::DOUBLE AS field_covered
    FROM field f LEFT JOIN expected e ON f.set_name IS NOT DISTINCT FROM e.set_name AND f.archetype = e.archetype""")

TOP_CUT_CONVERSION_SQL = with_models(f"""
    WITH entrants AS (
        SELECT md5(tournament_link) AS tournament_id, md5(concat_ws('-', name, tournament_link)) AS participant_id,
               count(*) OVER (PARTITION BY tournament_link) AS n,
               CASE WHEN regexp_full_match(place, '[0-9]+') THEN try_cast(place AS BIGINT) END AS place
        FROM ({MERGE_STANDINGS_LOADS_SQL})),
    counted AS (
        SELECT p.set_name, coalesce(a.archetype, 'Unknown') AS archetype, count(*)::BIGINT AS entrants,
               count(*) FILTER (WHERE place = 1)::BIGINT AS event_wins, count(*) FILTER (WHERE place BETWEEN 1 AND 8)::BIGINT AS top_8,
               sum(least(1.0::DOUBLE, 8::DOUBLE / n)) AS expected_top_8
        FROM entrants LEFT JOIN dim_deck_archetypes a USING (participant_id) LEFT JOIN tournament_periods p USING (tournament_id)
        GROUP BY 1, 2)
    SELECT set_name, archetype, entrants, event_wins, top_8, {pct_sql("top_8", "entrants")} AS conversion_rate, expected_top_8 FROM counted""")

SUGGEST_MISSING_LABELS_SQL = with_models("""
    WITH sizes AS (SELECT archetype, count(*) AS decks FROM dim_deck_archetypes GROUP BY 1),
    shares AS (SELECT a.archetype, n.name, count(*) / any_value(s.decks) AS share
               FROM deck_names n JOIN dim_deck_archetypes a USING (participant_id) JOIN sizes s ON s.archetype = a.archetype
               WHERE n.name IS NOT NULL GROUP BY 1, 2),
    norms AS (SELECT archetype, sum(share * share) AS norm FROM shares GROUP BY 1),
    open AS (SELECT participant_id, name, count(name) OVER (PARTITION BY participant_id) AS n
             FROM deck_names ANTI JOIN dim_deck_archetypes USING (participant_id)),
    scored AS (SELECT participant_id, archetype, sum(share) / sqrt(any_value(n) * any_value(norm)) AS similarity
               FROM open JOIN shares USING (name) JOIN norms USING (archetype) GROUP BY 1, 2),
    best AS (SELECT participant_id, max(similarity) AS similarity FROM scored GROUP BY 1)
    SELECT o.participant_id, min(s.archetype) AS suggested_archetype, coalesce(any_value(b.similarity), 0)::DOUBLE AS similarity
    FROM (SELECT DISTINCT participant_id FROM open) o LEFT JOIN best b USING (participant_id)
    LEFT JOIN scored s ON s.participant_id = o.participant_id AND s.similarity >= b.similarity - 1e-9
    GROUP BY o.participant_id""")

MATCH_RESULT_HISTORY_SQL = """
WITH reports AS (SELECT * FROM participant_matches
                 QUALIFY row_number() OVER (PARTITION BY tournament, "round", p1, _load_id ORDER BY _row_id DESC) = 1),
starts AS (SELECT * FROM reports WINDOW w AS (PARTITION BY tournament, "round", p1 ORDER BY _load_id)
           QUALIFY row_number() OVER w = 1 OR p2 IS DISTINCT FROM lag(p2) OVER w OR result IS DISTINCT FROM lag(result) OVER w)
SELECT tournament, "round", p1, (row_number() OVER w)::INTEGER AS version, p2, result, _load_id AS valid_from,
       lead(_load_id) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY tournament, "round", p1 ORDER BY _load_id)"""

PAGES_TO_REFETCH_SQL = f"""
WITH standings AS (SELECT *, regexp_replace(record, '\\s', '', 'g') AS packed FROM ({MERGE_STANDINGS_LOADS_SQL})),
records AS (SELECT *, CASE WHEN regexp_full_match(packed, '[0-9]+-[0-9]+-[0-9]+')
                           THEN list_transform(string_split(packed, '-'), lambda n: n::HUGEINT) END AS numbers FROM standings),
played AS (SELECT tournament, p1, [count(*) FILTER (WHERE result = 'WIN'), count(*) FILTER (WHERE result = 'LOSS'),
                                   count(*) FILTER (WHERE result = 'TIE')]::HUGEINT[] AS numbers
           FROM ({MERGE_MATCH_LOADS_SQL}) GROUP BY 1, 2),
filled AS (SELECT tournament, player FROM ({MERGE_DECK_LOADS_SQL}) WHERE len(decklist) > 0)
SELECT 'standings' AS gap, tournament_page AS page_url, tournament_page AS tournament, NULL::VARCHAR AS player
FROM ({MERGE_TOURNAMENT_LOADS_SQL}) WHERE tournament_page IS NOT NULL AND tournament_page NOT IN (SELECT tournament_link FROM standings)
UNION ALL SELECT 'deck', decklist_link, tournament_link, name FROM standings
WHERE decklist_link IS NOT NULL AND (tournament_link, name) NOT IN (SELECT (tournament, player) FROM filled)
UNION ALL SELECT CASE WHEN p.numbers IS NULL THEN 'history' ELSE 'results' END, matches, tournament_link, name
FROM records r LEFT JOIN played p ON p.tournament = r.tournament_link AND p.p1 = r.name
WHERE matches IS NOT NULL AND CASE WHEN p.numbers IS NULL THEN r.numbers IS DISTINCT FROM [0, 0, 0]::HUGEINT[] ELSE r.numbers <> p.numbers END"""

_LABELLED_COPIES = """
    copies AS (SELECT participant_id, name AS card_name, sum(quantity)::BIGINT AS copies FROM deck_lines
               WHERE name IS NOT NULL AND quantity > 0 GROUP BY 1, 2),
    decks AS (SELECT set_name, archetype, c.* FROM copies c JOIN participant_facts USING (participant_id) WHERE archetype IS NOT NULL)"""

TYPICAL_DECKLISTS_SQL = with_models(f"""
    WITH {_LABELLED_COPIES},
    sizes AS (SELECT set_name, archetype, count(DISTINCT participant_id) AS decks FROM decks GROUP BY 1, 2),
    pairs AS (SELECT a.set_name, a.archetype, a.participant_id, sum(least(a.copies, b.copies)) FILTER (WHERE a.participant_id <> b.participant_id) AS shared
              FROM decks a JOIN decks b ON a.set_name IS NOT DISTINCT FROM b.set_name AND a.archetype = b.archetype AND a.card_name = b.card_name
              GROUP BY 1, 2, 3),
    best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY set_name, archetype ORDER BY coalesce(shared, 0) DESC, participant_id) = 1)
    SELECT d.set_name, d.archetype, d.card_name, d.copies, d.participant_id, s.decks::BIGINT AS decks,
           CASE WHEN s.decks > 1 THEN coalesce(b.shared, 0)::DOUBLE / (s.decks - 1) END AS mean_shared_copies
    FROM best b JOIN decks d USING (participant_id)
    JOIN sizes s ON s.set_name IS NOT DISTINCT FROM b.set_name AND s.archetype = b.archetype""")

ROTATION_IMPACT_SQL = with_models(f"""
    WITH {_LABELLED_COPIES},
    last_marks AS (SELECT l.name AS card_name, max(r.regulation) AS mark
                   FROM deck_lines l JOIN release_sets r ON r.abbreviation = split_part(l.code, '-', 1) AND contains(l.code, '-')
                   WHERE l.quantity > 0 GROUP BY 1),
    lost AS (SELECT set_name, archetype, regulation, participant_id, sum(copies) AS copies,
                    coalesce(sum(copies) FILTER (WHERE mark <= regulation), 0) AS lost
             FROM decks LEFT JOIN last_marks USING (card_name) CROSS JOIN (SELECT DISTINCT regulation FROM release_sets) GROUP BY 1, 2, 3, 4)
    SELECT set_name, archetype, regulation, count(*)::BIGINT AS decks, count(*) FILTER (WHERE lost = 0)::BIGINT AS decks_untouched,
           {pct_sql("sum(lost)", "sum(copies)")} AS lost_share
    FROM lost GROUP BY 1, 2, 3""")

CARD_PAIRINGS_SQL = with_models("""
    WITH names AS (SELECT * FROM deck_names WHERE name IS NOT NULL),
    held AS (SELECT name, count(*) AS decks FROM names GROUP BY 1),
    pairs AS (SELECT a.name AS card_1, b.name AS card_2, count(*) AS decks_together
              FROM names a JOIN names b ON a.participant_id = b.participant_id AND a.name < b.name GROUP BY 1, 2)
    SELECT card_1, card_2, decks_together, h1.decks AS decks_with_card_1, h2.decks AS decks_with_card_2,
           (decks_together * (SELECT count(DISTINCT participant_id) FROM names))::DOUBLE / (h1.decks * h2.decks) AS lift
    FROM pairs JOIN held h1 ON h1.name = card_1 JOIN held h2 ON h2.name = card_2""")

RULE_COVERAGE_SQL = with_models("""
    WITH hits AS (SELECT rule_order, row_number() OVER (PARTITION BY participant_id ORDER BY score DESC, rule_order) AS place FROM rule_hits)
    SELECT r.*, count(place)::BIGINT AS decks_matched, count(*) FILTER (WHERE place = 1)::BIGINT AS decks_labelled
    FROM archetype_rules r LEFT JOIN hits USING (rule_order) GROUP BY ALL""")
