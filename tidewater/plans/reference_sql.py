"""Reference SQL (DuckDB dialect) for the change-log jobs, used by the tests.

Each statement is written from the base tables with DuckDB's own JSON
functions, so it shares no decoding code with the Spark jobs.  ``CHANGES``
is the common prelude: it decodes ``change_log`` into ``dec`` (every record,
with its reject reason) and ``valid`` (valid changes only).
"""

from __future__ import annotations

# Declared JSON type of every row-image field, per topic: s = string, i = 32-bit
# integer, l = 64-bit integer (epoch microseconds).
ROW_TYPES = {
    "lojadb.usuario.usuario": {"id": "s", "nome": "s", "sobrenome": "s", "idade": "i", "telefone": "s",
                               "email": "s", "created_at": "l", "updated_at": "l"},
    "lojadb.usuario.endereco": {"id": "s", "usuario_id": "s", "rua_logradouro": "s", "numero": "i",
                                "cidade": "s", "estado": "s", "pais": "s", "created_at": "l", "updated_at": "l"},
    "lojadb.compras.compras": {"id": "s", "usuario_id": "s", "valor": "s", "metodo_pagamento": "s",
                               "status_pedido": "s", "status_pagamento": "s", "expira_em": "l",
                               "created_at": "l", "updated_at": "l"},
    "lojadb.compras.pagamento": {"id": "s", "compra_id": "s", "status": "s"},
}


def _field_ok(base: str, field: str, kind: str) -> str:
    p = f"'{base}.{field}'"
    t = f"json_type(j, {p})"
    if kind == "s":
        return f"coalesce({t} IN ('VARCHAR', 'NULL'), true)"
    if kind == "l":
        return f"coalesce({t} IN ('BIGINT', 'UBIGINT', 'NULL'), true)"
    return (f"coalesce({t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') AND "
            f"TRY_CAST(j->>{p} AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)")


def _types_ok(prefix: str) -> str:
    branches = []
    for topic, fields in ROW_TYPES.items():
        checks = " AND ".join(_field_ok(f"{prefix}.{img}", f, k) for img in ("before", "after") for f, k in fields.items())
        branches.append(f"WHEN topic = '{topic}' THEN {checks}")
    return "CASE " + " ".join(branches) + " ELSE false END"


def changes_prelude(prefix: str = "$.payload") -> str:
    topics = ", ".join(f"'{t}'" for t in ROW_TYPES)
    return f"""
WITH rec AS (
  SELECT key, value, topic, "partition" AS part, "offset" AS off, "timestamp" AS ts,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v
  FROM change_log WHERE topic IN ({topics})
), js AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v::JSON END AS j FROM rec
), dec AS (
  SELECT *,
    CASE WHEN v IS NULL THEN NULL
         WHEN j IS NULL THEN 'not_json'
         WHEN coalesce(json_type(j, '$.payload'), 'NULL') <> 'OBJECT' THEN 'no_envelope'
         WHEN (j->>'$.payload.op') IS NULL OR (j->>'$.payload.op') NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
         WHEN NOT ({_types_ok(prefix)}) THEN 'type_mismatch'
         WHEN (CASE WHEN j->>'$.payload.op' = 'd' THEN j->>'$.payload.before.id'
                    ELSE j->>'$.payload.after.id' END) IS NULL THEN 'null_key'
    END AS reason,
    split_part(topic, '.', 2) || '.' || split_part(topic, '.', 3) AS source_table,
    j->>'$.payload.op' AS op,
    TRY_CAST(j->>'$.payload.ts_ms' AS BIGINT) AS ts_ms,
    TRY_CAST(j->>'$.payload.source.lsn' AS BIGINT) AS lsn,
    TRY_CAST(j->>'$.payload.source.ts_ms' AS BIGINT) AS source_ts_ms,
    TRY_CAST(j->>'$.payload.source.txId' AS BIGINT) AS tx_id,
    (j->>'$.payload.source.schema') || '.' || (j->>'$.payload.source.table') AS source_name,
    CASE WHEN j->>'$.payload.op' = 'd' THEN j->>'$.payload.before.id' ELSE j->>'$.payload.after.id' END AS id
  FROM js
), valid AS (
  SELECT * FROM dec WHERE v IS NOT NULL AND reason IS NULL
), users AS (
  SELECT *,
    CASE WHEN op <> 'd' THEN j->>'$.payload.after.nome' END AS nome,
    CASE WHEN op <> 'd' THEN j->>'$.payload.after.sobrenome' END AS sobrenome,
    CASE WHEN op <> 'd' THEN TRY_CAST(j->>'$.payload.after.idade' AS INTEGER) END AS idade,
    CASE WHEN op <> 'd' THEN j->>'$.payload.after.telefone' END AS telefone,
    CASE WHEN op <> 'd' THEN j->>'$.payload.after.email' END AS email,
    CASE WHEN op <> 'd' THEN TRY_CAST(j->>'$.payload.after.created_at' AS BIGINT) END AS created_at,
    CASE WHEN op <> 'd' THEN TRY_CAST(j->>'$.payload.after.updated_at' AS BIGINT) END AS updated_at
  FROM valid WHERE topic = 'lojadb.usuario.usuario'
), lake AS (
  SELECT id, nome, sobrenome, idade, telefone, email, created_at, updated_at, op, ts_ms, lsn,
         ts_ms / 1000.0 AS ts_unix,
         year(to_timestamp(ts_ms / 1000.0) AT TIME ZONE 'UTC')::INT AS year,
         month(to_timestamp(ts_ms / 1000.0) AT TIME ZONE 'UTC')::INT AS month,
         day(to_timestamp(ts_ms / 1000.0) AT TIME ZONE 'UTC')::INT AS day,
         ts
  FROM users
), winners AS (
  SELECT * FROM lake QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, lsn DESC) = 1
), changes AS (
  SELECT topic, source_table, id, ts_ms, lsn, op, min(ts) AS delivered, arg_min(part, ts) AS part,
         any_value(tx_id) AS tx_id, any_value(source_ts_ms) AS source_ts_ms
  FROM valid GROUP BY topic, source_table, id, ts_ms, lsn, op
)
"""


LAKE_COLS = "id, nome, sobrenome, idade, telefone, email, created_at, updated_at, op, ts_ms, lsn, ts_unix, year, month, day"
UTC_DATE = "CAST(to_timestamp(ts_ms / 1000.0) AT TIME ZONE 'UTC' AS DATE)"

# Rows of every table as their newest change leaves them, with the key they refer to.
REFERRING = """SELECT *, CASE WHEN op <> 'd' THEN CASE split_part(topic, '.', 3) WHEN 'pagamento' THEN j->>'$.payload.after.compra_id'
        WHEN 'usuario' THEN NULL ELSE j->>'$.payload.after.usuario_id' END END AS ref
    FROM valid QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY ts_ms DESC, lsn DESC) = 1"""

BODIES = {
    "buyer_retention": f""", bought AS (SELECT ref AS usuario_id,
            date_trunc('week', to_timestamp(floor((j->>'$.payload.after.created_at')::BIGINT / 1e6)) AT TIME ZONE 'UTC')::DATE AS week,
            trim(j->>'$.payload.after.valor', ' ') AS valor FROM ({REFERRING})
            WHERE topic = 'lojadb.compras.compras' AND op <> 'd' AND ref IS NOT NULL AND (j->>'$.payload.after.created_at') IS NOT NULL),
        cohorts AS (SELECT *, min(week) OVER (PARTITION BY usuario_id) AS cohort_week FROM bought)
        SELECT cohort_week, (date_diff('day', cohort_week, week) // 7)::INT AS weeks_later, count(DISTINCT usuario_id) AS buyers,
            count(*) AS purchases, coalesce(sum(CASE WHEN regexp_full_match(valor, '-?[0-9]+(\\.[0-9]{{1,2}})?')
                THEN TRY_CAST(valor AS DECIMAL(18, 2)) END), 0)::DECIMAL(28, 2) AS amount FROM cohorts GROUP BY ALL""",
    "current_orphans": f"""SELECT CASE source_table WHEN 'usuario.endereco' THEN 'endereco.usuario_id'
            WHEN 'compras.compras' THEN 'compras.usuario_id' ELSE 'pagamento.compra_id' END AS relation,
        c.id AS child_id, c.ref AS missing_key, c.ts_ms AS child_ts_ms, p.deleted AS parent_deleted_ms
        FROM ({REFERRING}) c LEFT JOIN (SELECT source_table AS parent, id AS pid, op AS pop, ts_ms AS deleted FROM ({REFERRING})) p
        ON p.pid = c.ref AND p.parent = CASE c.source_table WHEN 'compras.pagamento' THEN 'compras.compras' ELSE 'usuario.usuario' END
        WHERE c.op <> 'd' AND c.ref IS NOT NULL AND (p.pop IS NULL OR p.pop = 'd')""",
    "current_users_by_day": "SELECT year, month, day, count(*) AS users FROM winners WHERE op <> 'd' GROUP BY ALL",
    "latest_per_key": f"SELECT {LAKE_COLS} FROM winners",
    "changes_since": f"SELECT {LAKE_COLS} FROM winners WHERE ts_ms > 1710460800000",
    "state_as_of": f"""SELECT {LAKE_COLS} FROM (SELECT * FROM lake WHERE ts_ms <= 1706745600000
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, lsn DESC) = 1) WHERE op <> 'd'""",
    "flatten_after": "SELECT part AS partition, off AS offset, id, nome, sobrenome, idade, telefone, email, "
                     "created_at, updated_at, op, ts_ms FROM users",
    "epoch_seconds": "SELECT part AS partition, off AS offset, ts_ms, ts_ms / 1000.0 AS ts_unix FROM users",
    "date_parts": "SELECT part AS partition, off AS offset, ts_ms, year(d)::INT AS year, month(d)::INT AS month, "
                  f"day(d)::INT AS day FROM (SELECT part, off, ts_ms, {UTC_DATE} AS d FROM users)",
    "decode_rejects": "SELECT topic, part AS partition, off AS offset, ts AS timestamp, reason, v AS value_text "
                      "FROM dec WHERE reason IS NOT NULL",
    "daily_active_users": f"SELECT {UTC_DATE} AS change_date, count(DISTINCT id) AS users FROM users GROUP BY 1",
    "keys_split_across_days": f"""SELECT id, count(DISTINCT {UTC_DATE}) AS days, min({UTC_DATE}) AS first_day,
        max({UTC_DATE}) AS last_day FROM users WHERE op <> 'd' GROUP BY id HAVING count(DISTINCT {UTC_DATE}) > 1""",
    "changes_per_table_day": f"""SELECT source_table, {UTC_DATE} AS change_date, op, count(*) AS changes
        FROM changes GROUP BY ALL""",
    "distinct_keys_approx": f"""SELECT source_table, {UTC_DATE} AS change_date, count(DISTINCT id) AS approx_keys
        FROM valid GROUP BY ALL""",
    "most_changed_keys": """SELECT source_table, rank, id, changes FROM (
        SELECT source_table, id, count(*) AS changes,
               row_number() OVER (PARTITION BY source_table ORDER BY count(*) DESC, id) AS rank
        FROM changes GROUP BY source_table, id) WHERE rank <= 10""",
    "replication_lag": """SELECT topic, part AS partition, count(*) AS records,
        avg(epoch_ms(delivered) - ts_ms) AS avg_lag_ms, max(epoch_ms(delivered) - ts_ms) AS max_lag_ms,
        count(*) FILTER (WHERE epoch_ms(delivered) - ts_ms > 60000) AS late_records
        FROM changes GROUP BY topic, part""",
    "late_events": """SELECT a.topic, a.id, a.op, a.ts_ms, a.lsn, a.delivered, max(b.ts_ms) AS newer_ts_ms
        FROM changes a JOIN changes b ON a.topic = b.topic AND a.id = b.id AND b.delivered < a.delivered
        GROUP BY a.topic, a.id, a.op, a.ts_ms, a.lsn, a.delivered
        HAVING max((b.ts_ms, b.lsn)) > (a.ts_ms, a.lsn)""",
    "late_changes_after_delete": """SELECT w.topic, w.id, w.ts_ms AS delete_ts_ms, count(*) AS late_changes,
        max(c.delivered) AS last_delivered
        FROM (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY ts_ms DESC, lsn DESC) = 1) w
        JOIN changes c ON c.topic = w.topic AND c.id = w.id
        WHERE w.op = 'd' AND (c.ts_ms, c.lsn) < (w.ts_ms, w.lsn) AND c.delivered > w.delivered
        GROUP BY w.topic, w.id, w.ts_ms""",
    "apply_deletes": """SELECT w.id, w.ts_ms, w.lsn,
        count(c.id) FILTER (WHERE (c.ts_ms, c.lsn) < (w.ts_ms, w.lsn) AND c.delivered > w.delivered) AS late_changes
        FROM (SELECT * FROM changes WHERE topic = 'lojadb.usuario.usuario'
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, lsn DESC) = 1) w
        LEFT JOIN changes c ON c.topic = w.topic AND c.id = w.id
        WHERE w.op = 'd' GROUP BY w.id, w.ts_ms, w.lsn""",
    "transaction_summary": """SELECT tx_id, count(*) AS changes, list_sort(list_distinct(list(source_table))) AS tables,
        min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms, max(source_ts_ms) AS commit_ms,
        bool_or(op = 'r') AS snapshot FROM changes GROUP BY tx_id""",
    "route_tables": """SELECT CASE WHEN source_name IN ('usuario.usuario', 'usuario.endereco') THEN 'usuario_publication'
        ELSE 'compras_publication' END AS feed, source_name AS source_table, op, count(*) AS records
        FROM valid GROUP BY ALL""",
    "replayed_records": """SELECT topic, "partition", "offset", "timestamp", count(*) AS copies FROM change_log
        GROUP BY key, value, topic, "partition", "offset", "timestamp", timestampType HAVING count(*) > 1""",
    "offset_gaps": """SELECT topic, "partition", prev_offset, "offset",
        CASE WHEN "offset" > prev_offset THEN 'gap' ELSE 'rewind' END AS kind,
        CASE WHEN "offset" > prev_offset THEN "offset" - prev_offset - 1 END AS missing, "timestamp" AS at
        FROM (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "timestamp", "offset") AS prev_offset
              FROM (SELECT DISTINCT * FROM change_log))
        WHERE prev_offset IS NOT NULL AND "offset" <> prev_offset + 1""",
    "users_with_addresses": """, cur AS (
          SELECT topic, id, op, j->>'$.payload.after.usuario_id' AS usuario_id, j->>'$.payload.after.estado' AS estado
          FROM valid WHERE topic IN ('lojadb.usuario.usuario', 'lojadb.usuario.endereco')
          QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY ts_ms DESC, lsn DESC) = 1)
        SELECT u.id, count(a.id) AS addresses,
               coalesce(list_sort(list_distinct(list(a.estado) FILTER (WHERE a.estado IS NOT NULL))), []) AS states
        FROM (SELECT id FROM cur WHERE topic = 'lojadb.usuario.usuario' AND op <> 'd') u
        LEFT JOIN (SELECT * FROM cur WHERE topic = 'lojadb.usuario.endereco' AND op <> 'd') a ON a.usuario_id = u.id
        GROUP BY u.id""",
    "column_change_history": """, v AS (
          SELECT DISTINCT id, ts_ms, lsn, nome, sobrenome, CAST(idade AS VARCHAR) AS idade, telefone, email
          FROM users WHERE op <> 'd'),
        p AS (SELECT *, lag(nome) OVER w AS p_nome, lag(sobrenome) OVER w AS p_sobrenome, lag(idade) OVER w AS p_idade,
                     lag(telefone) OVER w AS p_telefone, lag(email) OVER w AS p_email, row_number() OVER w AS n
              FROM v WINDOW w AS (PARTITION BY id ORDER BY ts_ms, lsn))
        SELECT id, ts_ms, lsn, 'nome' AS column_name, p_nome AS old_value, nome AS new_value FROM p
          WHERE n > 1 AND nome IS DISTINCT FROM p_nome
        UNION ALL SELECT id, ts_ms, lsn, 'sobrenome', p_sobrenome, sobrenome FROM p WHERE n > 1 AND sobrenome IS DISTINCT FROM p_sobrenome
        UNION ALL SELECT id, ts_ms, lsn, 'idade', p_idade, idade FROM p WHERE n > 1 AND idade IS DISTINCT FROM p_idade
        UNION ALL SELECT id, ts_ms, lsn, 'telefone', p_telefone, telefone FROM p WHERE n > 1 AND telefone IS DISTINCT FROM p_telefone
        UNION ALL SELECT id, ts_ms, lsn, 'email', p_email, email FROM p WHERE n > 1 AND email IS DISTINCT FROM p_email""",
}

BODIES["rejects_by_reason_day"] = """SELECT topic, reason, CAST(ts AS DATE) AS delivery_date, count(*) AS rejects,
        any_value(delivered) AS delivered
    FROM (SELECT *, count(*) OVER (PARTITION BY topic, CAST(ts AS DATE)) AS delivered FROM dec WHERE v IS NOT NULL)
    WHERE reason IS NOT NULL GROUP BY ALL"""
BODIES["address_history_by_user"] = """, a AS (
      SELECT id, ts_ms, lsn, any_value(op) AS op, any_value(j) AS j FROM valid WHERE topic = 'lojadb.usuario.endereco'
      GROUP BY id, ts_ms, lsn),
    n AS (SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, lsn) AS to_ts_ms FROM a)
    SELECT j->>'$.payload.after.usuario_id' AS usuario_id, id AS endereco_id, ts_ms AS from_ts_ms, lsn, to_ts_ms,
           j->>'$.payload.after.rua_logradouro' AS rua_logradouro,
           CAST(j->>'$.payload.after.numero' AS INTEGER) AS numero, j->>'$.payload.after.cidade' AS cidade,
           j->>'$.payload.after.estado' AS estado, j->>'$.payload.after.pais' AS pais
    FROM n WHERE op <> 'd' AND (j->>'$.payload.after.usuario_id') IS NOT NULL"""
BODIES["purchase_facts"] = """, p AS (
      SELECT *, min(ts_ms) OVER (PARTITION BY id) AS first_ts_ms FROM valid WHERE topic = 'lojadb.compras.compras'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, lsn DESC) = 1),
    f AS (SELECT id, j->>'$.payload.after.usuario_id' AS usuario_id, first_ts_ms,
                 j->>'$.payload.after.metodo_pagamento' AS metodo_pagamento,
                 j->>'$.payload.after.status_pagamento' AS status_pagamento,
                 trim(j->>'$.payload.after.valor') AS valor FROM p WHERE op <> 'd'),
    b AS (SELECT f.id, arg_max(CASE WHEN u.op <> 'd' THEN {'n': u.nome, 'e': u.email} END, (u.ts_ms, u.lsn)) AS w
          FROM f JOIN (SELECT DISTINCT id, ts_ms, lsn, op, nome, email FROM users) u
            ON u.id = f.usuario_id AND u.ts_ms <= f.first_ts_ms
          WHERE NOT EXISTS (SELECT 1 FROM users x WHERE x.id = u.id AND x.ts_ms <= f.first_ts_ms
                            AND (x.ts_ms, x.lsn) > (u.ts_ms, u.lsn))
          GROUP BY f.id)
    SELECT f.id, usuario_id, metodo_pagamento, status_pagamento,
           CASE WHEN regexp_full_match(valor, '-?[0-9]+(\\.[0-9]{1,2})?') THEN TRY_CAST(valor AS DECIMAL(18,2)) END AS amount,
           first_ts_ms, w.n AS buyer_nome, w.e AS buyer_email
    FROM f LEFT JOIN b ON b.id = f.id"""
BODIES["users_table_new_column"] = """, w AS (
      SELECT * FROM valid WHERE topic = 'lojadb.usuario.usuario'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, lsn DESC) = 1)
    SELECT id, j->>'$.payload.after.nome' AS nome,
           CASE WHEN json_type(j, '$.payload.after.apelido') = 'VARCHAR' THEN j->>'$.payload.after.apelido' END AS apelido,
           ts_ms, lsn FROM w WHERE op <> 'd'"""

BODIES["unpaid_purchases_stream"] = """, p AS (
      SELECT * FROM valid WHERE topic = 'lojadb.compras.compras'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, lsn DESC) = 1),
    paid AS (SELECT j->>'$.payload.after.compra_id' AS id, min(ts_ms) AS ms FROM valid
             WHERE topic = 'lojadb.compras.pagamento' AND op <> 'd' AND j->>'$.payload.after.status' = 'Pago' GROUP BY 1),
    now AS (SELECT max(ts_ms) AS ms FROM valid WHERE topic LIKE 'lojadb.compras.%'),
    e AS (SELECT id, j->>'$.payload.after.usuario_id' AS usuario_id, j->>'$.payload.after.valor' AS valor,
                 CAST(j->>'$.payload.after.expira_em' AS BIGINT) AS expira_em FROM p WHERE op <> 'd')
    SELECT e.*, paid.ms AS paid_late_ms FROM e LEFT JOIN paid ON paid.id = e.id
    WHERE expira_em < (SELECT ms FROM now) * 1000 AND (paid.ms IS NULL OR paid.ms * 1000 > expira_em)"""

BODIES["linked_accounts"] = """, held AS (
      SELECT DISTINCT id, kind || c AS c FROM (
        SELECT id, 't' AS kind, telefone AS c FROM users WHERE op <> 'd'
        UNION ALL SELECT id, 'e', lower(trim(email)) FROM users WHERE op <> 'd') WHERE regexp_matches(c, '\\S')),
    tied AS (SELECT DISTINCT a.id AS a, b.id AS b FROM held a JOIN held b ON a.c = b.c),
    reach(id, other) AS (SELECT a, b FROM tied UNION SELECT reach.id, tied.b FROM reach JOIN tied ON tied.a = reach.other)
    SELECT id, min(other) AS group_id, count(*) AS members FROM reach GROUP BY id HAVING count(*) > 1"""

BODIES["erase_deleted_users"] = """, u AS (SELECT id FROM winners WHERE op = 'd'),
    a AS (SELECT id FROM (SELECT * FROM valid WHERE topic = 'lojadb.usuario.endereco' AND op <> 'd'
                          QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, lsn DESC) = 1)
          WHERE j->>'$.payload.after.usuario_id' IN (SELECT id FROM u)),
    o AS (SELECT *, CASE WHEN json_valid(decode(key)) THEN coalesce(decode(key)::JSON->>'$.payload.id', decode(key)::JSON->>'$.id')
                    END AS owner FROM change_log)
    SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM o
    WHERE NOT coalesce(topic = 'lojadb.usuario.usuario' AND owner IN (SELECT id FROM u), false)
      AND NOT coalesce(topic = 'lojadb.usuario.endereco' AND owner IN (SELECT id FROM a), false)"""

# The change log after repair; a repaired record gets the partition -1.
REPAIRED_LOG = r"""WITH fixed AS (
  SELECT *, CASE WHEN json_valid(t) AND json_exists(t, '$.op') AND NOT json_exists(t, '$.payload') THEN '{"payload":' || t || '}'
            ELSE t END AS r
  FROM (SELECT *, regexp_replace(decode(value), '"idade"(\s*:\s*)" *\+?(-?)0*([0-9]+) *"', '"idade"\1\2\3', 'g') AS t
        FROM change_log)
), repaired_log AS (
  SELECT * REPLACE (encode(r) AS value, CASE WHEN r = decode(value) THEN "partition" ELSE -1 END AS "partition") FROM fixed
), """
REPAIRED_USERS = """SELECT id, nome, sobrenome, idade, telefone, email, op, ts_ms, lsn, repaired
    FROM (SELECT *, bool_and(part = -1) OVER (PARTITION BY id, ts_ms, lsn) AS repaired FROM users)
    WHERE true QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, lsn DESC, part DESC) = 1"""

# Jobs that keep every record, readable or not.
BODIES["change_record_source"] = 'SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM change_log'
BODIES["raw_archive_stream"] = """SELECT topic, "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value
    FROM change_log"""
BODIES["decode_bytes"] = """SELECT topic, "partition", "offset", decode(key) AS key_text, decode(value) AS value_text
    FROM change_log"""
BODIES["epoch_timestamp"] = """SELECT part AS "partition", off AS "offset", make_timestamp(ts_ms * 1000) AS change_time,
    make_timestamp(created_at) AS created_time, make_timestamp(updated_at) AS updated_time FROM users"""
BODIES["bare_payload_parse"] = f""", b AS (
      SELECT *, j->>'$.op' AS op, CASE WHEN j->>'$.op' = 'd' THEN j->>'$.before.id' ELSE j->>'$.after.id' END AS id,
             CASE WHEN j->>'$.op' <> 'd' THEN j->'$.after' END AS a
      FROM js WHERE topic = 'lojadb.usuario.usuario' AND NOT json_exists(j, '$.payload') AND ({_types_ok('$')}))
    SELECT part AS "partition", off AS "offset", id, a->>'$.nome' AS nome, a->>'$.sobrenome' AS sobrenome,
           CAST(a->>'$.idade' AS INTEGER) AS idade, a->>'$.telefone' AS telefone, a->>'$.email' AS email,
           CAST(a->>'$.created_at' AS BIGINT) AS created_at, CAST(a->>'$.updated_at' AS BIGINT) AS updated_at, op,
           TRY_CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms
    FROM b WHERE op IN ('r', 'c', 'u', 'd') AND id IS NOT NULL"""

# Lake-table jobs whose visible rows equal the current users.
for _name in ("cdc_stream_upsert", "upsert_global_event", "stream_resume", "stream_crash_replay", "new_versions_stream"):
    BODIES[_name] = f"SELECT {LAKE_COLS} FROM winners WHERE op <> 'd'"
BODIES["lake_scan"] = f"SELECT {LAKE_COLS} FROM winners WHERE op <> 'd' AND year = 2024 AND month = 3"
BODIES["lake_catalog_publish"] = "SELECT year, month, day, count(*) AS rows FROM winners WHERE op <> 'd' GROUP BY ALL"
BODIES["upsert_partition_arrival"] = f"""SELECT {LAKE_COLS} FROM lake WHERE op <> 'd'
    QUALIFY row_number() OVER (PARTITION BY id, year, month, day ORDER BY CAST(ts AS DATE) DESC, ts_ms DESC, lsn DESC) = 1"""
BODIES["console_decode_tail"] = ("SELECT id, nome, sobrenome, idade, telefone, email, created_at, updated_at, op, ts_ms, "
                                 "ts_unix, year, month, day FROM lake")
BODIES["cdc_stream_upsert_compat"] = f"""SELECT {LAKE_COLS} FROM lake WHERE op <> 'd'
    QUALIFY row_number() OVER (PARTITION BY id, year, month, day ORDER BY ts_ms DESC, lsn DESC) = 1"""


def reference_sql(name: str) -> str:
    """Full DuckDB statement for the job ``name`` (prelude plus body)."""
    if name == "repair_rejected_changes":
        decoded = changes_prelude().lstrip().removeprefix("WITH ").replace("FROM change_log", "FROM repaired_log")
        return f"{REPAIRED_LOG}{decoded} SELECT * FROM ({REPAIRED_USERS}) WHERE op <> 'd'"
    body = BODIES[name].lstrip()
    if body.startswith(","):
        return changes_prelude().rstrip().replace("WITH", "WITH RECURSIVE", 1) + "\n" + body
    return changes_prelude() + body


# -- exports -----------------------------------------------------------------------

EXPORT_COLUMNS = {
    "usuario": ["id", "nome", "sobrenome", "idade", "telefone", "email", "created_at", "updated_at"],
    "endereco": ["id", "usuario_id", "rua_logradouro", "numero", "cidade", "estado", "pais", "created_at", "updated_at"],
    "compras": ["id", "usuario_id", "valor", "metodo_pagamento", "status_pedido", "status_pagamento", "expira_em",
                "created_at", "updated_at"],
    "pagamento": ["id", "compra_id", "status"],
}
EXPORT_INTS = {"usuario": ["idade"], "endereco": ["numero"]}
EXPORT_TIMES = {"usuario": ["created_at", "updated_at"], "endereco": ["created_at", "updated_at"],
                "compras": ["expira_em", "created_at", "updated_at"]}
EXPORT_FKS = [("endereco", "usuario_id", "usuario"), ("compras", "usuario_id", "usuario"), ("pagamento", "compra_id", "compras")]

TS_OK = ("(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
         "AND TRY_CAST({c} AS TIMESTAMP) IS NOT NULL)")
INT_OK = "(regexp_full_match(trim({c}), '[+-]?[0-9]+') AND TRY_CAST(trim({c}) AS INTEGER) IS NOT NULL)"


def _type_checks(t: str) -> list:
    out = []
    for c in EXPORT_COLUMNS[t]:
        out.append((c, "length", f"length({c}) > 255"))
        if c in EXPORT_INTS.get(t, []):
            out.append((c, "integer", "NOT " + INT_OK.format(c=c)))
        if c in EXPORT_TIMES.get(t, []):
            out.append((c, "timestamp", "NOT " + TS_OK.format(c=c)))
    return out


EXPORT_BODIES = {
    "audit_primary_key": " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, id, count(*) AS rows FROM {t} GROUP BY id HAVING id IS NULL OR count(*) > 1"
        for t in EXPORT_COLUMNS),
    "audit_foreign_key": " UNION ALL ".join(
        f"SELECT '{c}.{col}' AS relation, {col} AS missing_key, count(*) AS rows FROM {c} "
        f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL) GROUP BY {col}"
        for c, col, p in EXPORT_FKS),
    "audit_allowed_values": "SELECT 'pagamento' AS table_name, 'status' AS column_name, status AS value, "
                            "count(*) AS rows FROM pagamento WHERE status NOT IN ('Pago', 'Rejeitado', 'Expirado') "
                            "GROUP BY status",
    "audit_types": " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, {c} AS value, count(*) AS rows "
        f"FROM {t} WHERE {c} IS NOT NULL AND {cond} GROUP BY {c}"
        for t in EXPORT_COLUMNS for c, r, cond in _type_checks(t)),
    "payment_orphan_chain": """WITH pairs AS (SELECT DISTINCT id AS payment_id, compra_id FROM pagamento
          WHERE id IS NOT NULL AND compra_id IS NOT NULL)
        SELECT payment_id, compra_id, NULL::VARCHAR AS usuario_id, 'purchase_missing' AS break FROM pairs
          WHERE compra_id NOT IN (SELECT id FROM compras WHERE id IS NOT NULL)
        UNION ALL
        SELECT p.payment_id, p.compra_id, min(c.usuario_id), 'user_missing' FROM pairs p JOIN compras c ON c.id = p.compra_id
          WHERE c.usuario_id IS NOT NULL AND c.usuario_id NOT IN (SELECT id FROM usuario WHERE id IS NOT NULL)
          GROUP BY p.payment_id, p.compra_id""",
    "purchase_payment_status": """SELECT c.id AS compra_id, count(p.compra_id) AS payments,
          coalesce(bool_or(p.status = 'Pago'), false) AS paid,
          coalesce(list_sort(list_distinct(list(p.status) FILTER (WHERE p.status IS NOT NULL))), []) AS statuses
        FROM (SELECT DISTINCT id FROM compras WHERE id IS NOT NULL) c
        LEFT JOIN (SELECT DISTINCT * FROM pagamento) p ON p.compra_id = c.id GROUP BY c.id""",
    "purchase_totals_by_user": """SELECT usuario_id, count(*) AS purchases,
          CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(valor), '-?[0-9]+(\\.[0-9]{1,2})?')
                                 THEN CAST(trim(valor) AS DECIMAL(18,2)) END), 0) AS DECIMAL(18,2)) AS total,
          count(*) FILTER (WHERE valor IS NULL OR NOT regexp_full_match(trim(valor), '-?[0-9]+(\\.[0-9]{1,2})?')) AS unreadable
        FROM (SELECT DISTINCT * FROM compras) GROUP BY usuario_id""",
    "shared_contacts": """WITH c AS (
          SELECT DISTINCT 'telefone' AS kind, telefone AS value, id FROM usuario WHERE id IS NOT NULL AND telefone IS NOT NULL
          UNION SELECT DISTINCT 'email', lower(trim(email)), id FROM usuario WHERE id IS NOT NULL AND email IS NOT NULL)
        SELECT kind, value, count(*) AS users, list_sort(list(id)) AS ids FROM c GROUP BY kind, value HAVING count(*) >= 2""",
}


def _load_sql() -> str:
    """Verdict per distinct exported row: parents come first, so that children can ask for loaded ones."""
    steps, out = [], []
    for t, columns in EXPORT_COLUMNS.items():
        rules = [("primary_key", "id IS NULL OR count(*) OVER (PARTITION BY id) > 1")]
        checks = _type_checks(t)
        for rule in ("length", "integer", "timestamp"):
            found = [f"({c} IS NOT NULL AND {cond})" for c, r, cond in checks if r == rule]
            rules += [(rule, " OR ".join(found))] if found else []
        rules += [("allowed_values", "status NOT IN ('Pago', 'Rejeitado', 'Expirado')")] if t == "pagamento" else []
        rules += [("foreign_key", f"{c} IS NOT NULL AND {c} NOT IN (SELECT id FROM v_{p} WHERE reason IS NULL)")
                  for child, c, p in EXPORT_FKS if child == t]
        cases = " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in rules)
        steps.append(f"v_{t} AS (SELECT *, CASE {cases} END AS reason FROM (SELECT DISTINCT {', '.join(columns)} FROM {t}))")
        out.append(f"SELECT '{t}' AS table_name, [{', '.join(columns)}] AS row_values, reason FROM v_{t}")
    return f"WITH {', '.join(steps)} {' UNION ALL '.join(out)}"


EXPORT_BODIES["load_source_tables"] = _load_sql()
EXPORT_BODIES["external_table_roundtrip"] = """SELECT * EXCLUDE (status_pagamento), status_pagamento FROM compras"""

_WORDS = "regexp_extract_all(nfc_normalize(lower({})), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')"
EXPORT_BODIES["hybrid_search"] = f"""WITH c AS (
      SELECT chunk_key, any_value({_WORDS.format('text')}) AS w, any_value(embedding) AS e FROM vector_index GROUP BY chunk_key),
    t AS (SELECT chunk_key, len(w) AS l, word, count(*) AS f FROM (SELECT *, unnest(w) AS word FROM c) GROUP BY ALL),
    d AS (SELECT word, count(*) AS n FROM t GROUP BY word),
    q AS (SELECT DISTINCT question_id, unnest({_WORDS.format('question')}) AS word FROM questions),
    s AS (SELECT question_id, chunk_key, sum(ln(1 + ((SELECT count(*) FROM c) - n + 0.5) / (n + 0.5)) * 2.2 * f
                 / (f + 0.3 + 0.9 * l / (SELECT avg(len(w)) FROM c))) AS s
          FROM q JOIN t USING (word) JOIN d USING (word) GROUP BY ALL),
    k AS (SELECT question_id, chunk_key, row_number() OVER (PARTITION BY question_id ORDER BY round(s, 9) DESC, chunk_key) AS r
          FROM s QUALIFY r <= 50),
    v AS (SELECT question_id, chunk_key, row_number() OVER (PARTITION BY question_id ORDER BY
                 list_distance(q.embedding::DOUBLE[], e::DOUBLE[]), chunk_key) AS r
          FROM questions q JOIN c ON len(q.embedding) = len(e) QUALIFY r <= 50),
    b AS (SELECT question_id, chunk_key, k.r AS keyword_rank, v.r AS vector_rank,
                 coalesce(1 / (60 + k.r), 0) + coalesce(1 / (60 + v.r), 0) AS score
          FROM k FULL JOIN v USING (question_id, chunk_key))
    SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, chunk_key) AS rank,
           chunk_key, keyword_rank, vector_rank, score FROM b QUALIFY rank <= 4"""


def export_sql(name: str) -> str:
    return EXPORT_BODIES[name]
