from escapecast.cli import main
from escapecast.llm import jobs

main(modules=[jobs])
