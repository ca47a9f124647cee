-- Root of every lock's relock chain (smallest prior link; a cycle resolves to its smallest lock).
WITH RECURSIVE links AS (
  SELECT lock_id, min(prior_lock_id) AS nxt FROM (SELECT DISTINCT ON (event_id) * FROM lock_events) WHERE prior_lock_id IS NOT NULL GROUP BY lock_id
), walk(lock_id, cur, seen, done, root, depth) AS (
  SELECT lock_id, lock_id, [lock_id], FALSE, NULL::VARCHAR, 0 FROM (SELECT DISTINCT lock_id FROM rate_locks)
  UNION ALL
  SELECT w.lock_id, l.nxt, list_append(w.seen, l.nxt),
         l.nxt IS NULL OR list_position(w.seen, l.nxt) IS NOT NULL,
         CASE WHEN l.nxt IS NULL THEN w.cur
              WHEN list_position(w.seen, l.nxt) IS NOT NULL THEN list_min(w.seen[list_position(w.seen, l.nxt):]) END,
         CASE WHEN l.nxt IS NULL THEN len(w.seen) - 1 WHEN list_position(w.seen, l.nxt) IS NOT NULL THEN len(w.seen) END
  FROM walk w LEFT JOIN links l ON l.lock_id = w.cur WHERE NOT w.done
), roots AS (SELECT lock_id, root AS root_lock_id, CAST(depth AS INTEGER) AS depth FROM walk WHERE done),
ch AS (SELECT DISTINCT ON (event_id) lock_id, chain_id FROM lock_events)
SELECT r.lock_id, r.root_lock_id, r.depth,
       CASE WHEN count(c.chain_id) = 0 THEN NULL ELSE bool_and(c.chain_id = r.root_lock_id) END AS chain_id_agrees
FROM roots r LEFT JOIN ch c ON c.lock_id = r.lock_id AND c.chain_id IS NOT NULL GROUP BY r.lock_id, r.root_lock_id, r.depth
