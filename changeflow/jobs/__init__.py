"""Runnable jobs: functions of (spark, base_dir) that read the feeds of one folder."""
