from isohyet.cli import main
from isohyet.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
