"""Plans over the change log: decoding, snapshots, replication, histories and audits."""
