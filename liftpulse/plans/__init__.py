"""End-to-end jobs over a fleet folder.

Each public job takes ``(spark, root)`` - a session and the folder holding the
fleet's tables - plus keyword parameters with the site's defaults, and returns
a DataFrame.  Jobs compose the operators; they hold no logic of their own
beyond choosing inputs and parameters.
"""
