-- The nightly run leaves exactly the spine's lock snapshots stored.
-- uses: lock_snapshots
SELECT * FROM lock_snapshots
