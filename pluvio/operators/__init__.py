"""DataFrame-to-DataFrame transforms: cleaning, marts, writes, replication, checks and analytics."""
