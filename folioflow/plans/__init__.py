"""Runnable jobs: each reads the tables it needs from a folder, runs its
operators and performs the writes the job is responsible for."""
