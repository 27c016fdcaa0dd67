from callcast.cli import main

main()
