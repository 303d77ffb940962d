from haunts.cli import main

main()
