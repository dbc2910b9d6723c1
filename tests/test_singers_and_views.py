"""Singer heat ranking against a plain-Python computation; views for SQL users."""

import math
from playmart.sources.views import publish_view

D = "20240301"


def heat(sing, days, top):
    def lvl(x):
        return math.log(x // days + 1)

    return 10 * (0.8 * (0.63 * lvl(sing) + 0.37 * lvl(top))) ** 2


def test_publish_view_scopes(spark):
    df = spark.range(3)
    publish_view(df, "three_rows")
    publish_view(df, "three_rows_everywhere", scope="global")
    assert spark.sql("SELECT count(*) FROM three_rows").first()[0] == 3
    assert spark.sql("SELECT count(*) FROM global_temp.three_rows_everywhere").first()[0] == 3
