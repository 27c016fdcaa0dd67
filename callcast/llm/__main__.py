from callcast.cli import main
from callcast.llm import jobs

main(modules=[jobs])
