"""wattlens: Spark analytics for yearly electricity consumption per municipality.

The library turns the published per-municipality table (or the delivered text
files it comes from) into two analyses:

* sector leaders: which economic sector most often leads consumption per site in
  each department, and each sector's strongest department;
* consumption profiles: the housing, heating and population traits typical of each
  quartile class of residential consumption per site.

It also cleans and profiles the table, ingests the delivered files in batch and as a
stream, and offers approximate variants for very large inputs. Every job is a lazy
Spark DataFrame plan built from built-in expressions.
"""

__version__ = "0.2.0"
