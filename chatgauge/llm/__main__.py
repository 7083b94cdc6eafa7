"""Run a corpus query: `python -m chatgauge.llm quality_verdicts /data/corpus --save /data/out`."""

from chatgauge import cli
from chatgauge.llm import queries
from chatgauge.plans.catalog import public_functions
from chatgauge.session import build_session

if __name__ == "__main__":
    parsed = cli.build_parser(public_functions(queries), "chatgauge.llm").parse_args()
    cli.execute(build_session(), parsed)
