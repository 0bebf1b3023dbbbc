"""Stage jobs and named datasets over a folder of tables.

* ``star``: raw filing rows → recipients, contributors, events, contributions.
* ``names``: donor-name clean-up stage, name variants, metrics, masked view.
* ``gold``: the five summary tables and their nine checks.
* ``compliance``: compliance flags, disclosure list and five checks.
* ``dashboard``: the 27 dashboard datasets, the refresh job and SQL views.
* ``profiling``: profiles of raw and star tables and cleaning-rule previews.
* ``quality_log``: the shared log across the checked stages.
* ``pipeline``: the whole run, stopping at the first failed stage.

Each named dataset is a function ``(spark, folder_of_tables, ...) -> DataFrame``;
the DuckDB SQL constants beside them state the same results for the tests.
"""
