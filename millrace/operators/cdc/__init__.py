"""Change data capture (CDC): decoding, repair, snapshots, history, changelogs and audits."""
