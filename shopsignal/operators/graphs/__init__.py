"""Graph algorithms over an edge DataFrame with ``source`` and ``target`` columns.

They run to convergence, with no iteration limit. Each iteration is checkpointed to shared storage,
so query plans stay small and a lost executor costs at most one iteration.
"""
