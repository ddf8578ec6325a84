"""Runnable plans: each takes (spark, folder of landing tables) and returns a DataFrame.

They compose the operators over the landing tables; the jobs among them also
write the lake's layers below the session's shared folder.
"""
