SELECT * EXCLUDE (_fivetran_synced) RENAME (returned_at AS returned_date) FROM gd_returns
