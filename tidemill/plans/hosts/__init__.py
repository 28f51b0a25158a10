"""Fleet-wide queries over the host snapshots collected by a monitoring agent.

A snapshot is one row with array columns for the host's accounts, processes, sockets and so on.
The ids in those arrays are scoped to that snapshot.
"""
