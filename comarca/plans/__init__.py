"""Jobs: each public function takes ``(spark, source_dir, **parameters)`` and
returns a DataFrame. Jobs that the reports publish also write their table
under the output root of ``source_dir`` and return it read back.

Modules follow the inputs: ``income`` (the income feed), ``islands`` (feed
plus code list), ``education`` (education extract), ``boundaries`` (GeoJSON
features), ``choropleth`` (feed plus boundaries), ``codelist`` (the code
list and cross-source checks) and ``publish`` (all reports in one run).
"""
